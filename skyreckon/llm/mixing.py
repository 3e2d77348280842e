"""Mix sources to target weights by apportioning fixed-size token blocks.

Each source's documents are concatenated into a stream, repeated up to the pass limit, and split into
equal blocks. A source's k-th block has the quotient target / (2k - 1), and blocks are allocated in
descending quotient order (Sainte-Laguë, 1910). Splitting that order into shards gives each shard
integer quotas, so every prefix of the shards is itself a proportional mix. A seeded permutation then
selects the blocks for each quota, exhausting one pass over a source before starting the next.

Only built-in Spark functions are used. Sources stay in a DataFrame regardless of their number, and
rows are only sorted within small buckets, so a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreckon.functions.columns import computed_once, require_columns
from skyreckon.llm.frames import column, deduplicate_by_id
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import number_rows, running_totals
from skyreckon.runtime import SizedTable, materialize_with_size, materialize

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]++"
_ROWS_PER_RUN = 128
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. ``stream`` numbers the sources in code point order, nulls last.

    ``sources``
        each ``source`` with its ``weight``, ``source_size`` and ``target``;
    ``quotas``
        the block ``quota`` per ``shard`` and stream, and the count taken by ``earlier`` shards;
    ``blocks``
        the ``shard`` assigned to each selected ``block`` of a stream;
    ``documents``
        each ``id`` with its ``size``, its ``start`` offset in the stream, and its source's stats.
    """

    sources: DataFrame
    quotas: DataFrame
    blocks: DataFrame
    documents: DataFrame
    block_tokens: int

    def spans(self) -> DataFrame:
        """Return the document spans in each selected block.

        A span has length ``tokens``, and starts at ``first`` in the document and at ``offset`` in
        the block.
        """
        output_cols = ("shard", "source", "block", "offset", "id", "first", "tokens")
        return (
            self._pieces()
            .filter("shard IS NOT NULL AND tokens > 0")
            .select(*output_cols)
        )

    def usage(self) -> DataFrame:
        """Return every document with the number of tokens ``taken`` from it, including repeats."""
        tokens_taken = F.expr("sum(nvl2(shard, tokens, 0)) AS taken")
        return (
            self._pieces()
            .groupBy("id", "size", "source", "source_size", "target")
            .agg(tokens_taken)
        )

    def texts(
        self, df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each selected block's text, joining tokens by spaces and documents by newlines."""
        words = _tokenize(text).alias("words")
        tokenized_df = df.select(
            column(key).alias("id"), F.struct(F.size(words), words).alias("text")
        )
        spans = (
            self.spans().groupBy("id").agg(F.collect_list(F.struct("*")).alias("spans"))
        )
        span_expr = "struct(offset, array_join(slice(text.words, first + 1, tokens), ' ') AS piece)"
        return (
            spans.join(deduplicate_by_id(tokenized_df, "id", "text"), "id")
            .selectExpr("text", "inline(spans)")
            .groupBy("shard", "source", "block")
            .agg(
                F.expr(
                    rf"array_join(sort_array(collect_list({span_expr})).piece, '\n') AS text"
                )
            )
        )

    def _pieces(self) -> DataFrame:
        """Split documents at block boundaries for each pass, and add the block's shard, if any."""
        block_size = self.block_tokens
        passes_expr = f"sequence(0, greatest(int(try_divide(bids * {block_size} - 1, source_size)), 0))"
        blocks_expr = f"sequence(start div {block_size}, (start + greatest(size - 1, 0)) div {block_size})"
        offset_exprs = {
            "offset": f"greatest(start - block * {block_size}, 0)",
            "first": f"greatest(block * {block_size} - start, 0)",
        }
        return (
            self.documents.withColumn("pass", F.explode(F.expr(passes_expr)))
            .withColumn("start", F.expr("start + pass * source_size"))
            .withColumn("block", F.explode(F.expr(blocks_expr)))
            .withColumns({name: F.expr(value) for name, value in offset_exprs.items()})
            .withColumn("tokens", F.expr(f"least(size - first, {block_size} - offset)"))
            .transform(lookup, self.blocks, ["stream", "block"])
        )


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Return a weight expression for :func:`plan_mix` that assigns ``cycle`` round-robin."""
    return F.get(
        F.lit(list(map(float, cycle))), (F.col("stream") % len(cycle)).cast("int")
    )


def plan_mix(
    df: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_passes: float = 3,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    block_tokens: int = 2048,
    min_blocks: int = 1 << 14,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, tokenizing on ASCII whitespace.

    ``weight`` is an expression over ``source``, ``source_size`` and ``stream``, such as
    ``pow(source_size, 0.5)``; null, NaN and negative weights count as 0. Targets are proportional to
    the weights but capped at ``max_passes`` times the source size, with the excess redistributed by
    weight. No source gets more than its target rounded up to a whole block. Blocks have
    ``block_tokens`` tokens, or fewer if the mix would otherwise have under ``min_blocks`` blocks,
    too few to meet its targets.

    The plan depends on the seed, not on row order or partitioning. Ties between quotients go to the
    source that sorts first, and null is treated as a regular source. Null and empty texts have size
    0, and a long text spans multiple blocks, which are selected individually. Rows with a null id
    are dropped, and the rest are deduplicated by id, keeping the largest. Other columns are ignored,
    and empty input gives an empty mix.
    """
    require_columns(df, [key, source, text])
    if min(block_tokens, min_blocks, shard_blocks) < 1 or min(share, max_passes) < 0:
        raise ValueError(
            "Sizes must be positive, and the share and the passes not negative"
        )
    token_count = F.size(_tokenize(text)).cast("long")
    doc_metadata = F.struct(token_count.alias("size"), column(source).alias("source"))
    doc_sizes = materialize(
        df.select(column(key).alias("id"), doc_metadata.alias("facts"))
    )
    doc_sizes = deduplicate_by_id(doc_sizes, "id", "facts").select("id", "facts.*")

    source_totals = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    source_totals = source_totals.toDF("source", "source_size", "rows")
    sources = number_rows(source_totals, [F.asc_nulls_last("source")], "stream")
    sources = materialize_with_size(
        sources.withColumn("weight", F.greatest(F.nanvl(weight, F.lit(0)), F.lit(0)))
    )
    budget = share * (sources.frame.agg(F.sum("source_size")).first()[0] or 0)
    block_tokens = min(block_tokens, max(1, int(budget // min_blocks)))
    sources = materialize_with_size(
        _with_apportionment_inputs(
            _with_targets(sources, budget, max_passes), block_tokens
        )
    )

    quotas = materialize(_allocate_quotas(sources.frame, block_tokens, shard_blocks))
    blocks = _sample_blocks(lookup(quotas, sources, ["stream"]), block_tokens, seed)
    source_summary = sources.frame.select(
        "source", "stream", "weight", "source_size", "target"
    )
    return MixPlan(
        source_summary,
        quotas,
        blocks,
        _assign_stream_offsets(doc_sizes, sources),
        block_tokens,
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.nvl(column(text).cast("string"), F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )


def _with_targets(sources: SizedTable, budget: float, max_passes: float) -> DataFrame:
    """Add each source's ``target`` by water-filling: ``min(limit, scale * weight)``.

    Sources reach their limits in order of limit / weight. Treating the wrong prefix of that order as
    capped underestimates the shared scale, so the maximum over all prefixes is the correct one.
    """
    limits_df = sources.frame.withColumn(
        "limit", F.floor(F.col("source_size") * max_passes)
    )
    # Sum the weights as decimals so the result does not depend on summation order.
    sum_cols = {"_limit": "limit", "_weight": F.col("weight").cast("decimal(36, 18)")}
    weighted_sources = sources.reduced(limits_df.filter("weight > 0"))
    cumulative_df = running_totals(
        weighted_sources, [], [F.expr("limit / weight"), "stream"], sum_cols
    )
    scale = f"max(try_divide({budget}D - before_limit, double(total_weight - before_weight)))"
    scale = F.zeroifnull(cumulative_df.selectExpr(scale).scalar())
    return limits_df.withColumn(
        "target", F.least(F.expr("double(limit)"), scale * F.col("weight"))
    )


def _with_apportionment_inputs(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's token target as ``votes`` and its candidate block count as ``bids``.

    The target is rounded, and capped at the whole blocks that fit within the source's limit.
    """
    target_tokens = f"least(bigint(round(target)), limit - limit % {block_size})"
    num_candidates = f"({target_tokens} + {block_size - 1}) div {block_size}"
    return sources.withColumns(
        {"votes": F.expr(target_tokens), "bids": F.expr(num_candidates)}
    )


def _allocate_quotas(
    sources: DataFrame, block_size: int, shard_blocks: int
) -> DataFrame:
    """Rank candidate blocks by quotient, and count the selected ones per source and shard.

    A candidate's rank is roughly the total target divided by twice its quotient. That estimate
    groups candidates into small buckets of adjacent ranks without a global sort.
    """
    total_tokens = sources.agg(F.sum("votes")).first()[0] or 0
    bucket = F.floor(total_tokens / F.col("quotient") / (2 * _ROWS_PER_RUN))
    candidates = (
        _explode_range(sources.select("stream", "votes", "bids"), "bids", "turn")
        .selectExpr("stream", "turn", "votes / (2 * turn + 1) AS quotient")
        .withColumn("run", bucket)
    )
    return (
        _with_start_offset(candidates, [], [F.desc("quotient"), "stream"], F.lit(1))
        .filter(f"start < {(total_tokens + block_size // 2) // block_size}")
        .groupBy(F.expr(f"start div {shard_blocks} AS shard"), "stream")
        .agg(F.count("*").alias("quota"), F.min("turn").alias("earlier"))
    )


def _explode_range(df: DataFrame, count_col: str, into: str) -> DataFrame:
    """Explode each row into one row per index below ``count_col``, in chunks across all tasks."""
    chunk_size = f"ceil(sqrt({count_col}))"
    chunk_starts = F.expr(f"explode(sequence(0, {count_col} - 1, {chunk_size}))")
    indices = F.expr(
        f"explode(sequence({into}, least({into} + {chunk_size}, {count_col}) - 1))"
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.filter(f"{count_col} > 0").withColumn(into, chunk_starts)
    return chunks.repartition(num_partitions, *chunks.columns).withColumn(into, indices)


def _sample_blocks(quotas: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Fill the quotas by sampling each source's blocks without replacement, one pass at a time.

    A block belongs to the pass in which it starts.
    """

    def first_block_expr(pass_expr: str) -> str:
        return f"least((({pass_expr}) * source_size + {block_size - 1}) div {block_size}, limit div {block_size})"

    draws = quotas.selectExpr(
        "*", "explode(sequence(earlier, earlier + quota - 1)) AS turn"
    )
    draws = draws.withColumn("pass", F.expr(f"turn * {block_size} div source_size"))
    pass_start = F.expr(first_block_expr("pass"))
    pass_end = F.expr(first_block_expr("pass + 1"))
    permutation_cols = {
        "count": pass_end - pass_start,
        "key": F.xxhash64(F.lit(seed), "source", "pass"),
    }
    block = pass_start + _shuffle_index(
        F.col("turn") - pass_start, F.col("count"), F.col("key")
    )
    keyed_df = computed_once(
        draws.withColumns(permutation_cols), list(permutation_cols)
    )
    return keyed_df.select("shard", "stream", block.alias("block"))


def _shuffle_index(index: Column, count: Column, key: Column) -> Column:
    """Permute an index in ``[0, count)`` with the swap-or-not shuffle (Hoang et al., 2012)."""

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, round_num) % count - current, count)
        return F.when(
            F.xxhash64(key, round_num, F.least(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _assign_stream_offsets(doc_sizes: DataFrame, sources: SizedTable) -> DataFrame:
    """Add each document's ``start`` offset in its stream, ordered by id hash bucket, then id."""
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("named")
    source_stats = sources.frame.select(
        join_key, "stream", "source_size", "target", "bids", "rows"
    )
    joined_df = lookup(
        doc_sizes.select("*", join_key), sources.reduced(source_stats), ["named"]
    )
    joined_df = joined_df.withColumn(
        "run", F.expr(f"pmod(xxhash64(id), rows div {_ROWS_PER_RUN} + 1)")
    )
    return _with_start_offset(
        joined_df.drop("named", "rows"), ["stream"], ["id"], F.col("size")
    )


def _with_start_offset(
    df: DataFrame, group_by: list[str], order_by: list, size: Column
) -> DataFrame:
    """Replace the ``run`` bucket column with ``start``, the exclusive running total of ``size``.

    Within each group, this sums all earlier buckets and the preceding rows of the current bucket.
    """
    bucket_keys = [*group_by, "run"]
    bucket_totals = materialize_with_size(
        df.groupBy(*bucket_keys).agg(F.sum(size).alias("size"))
    )
    bucket_offsets = running_totals(bucket_totals, group_by, ["run"], "size").select(
        *bucket_keys, "before"
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_offsets = df.withColumn("start", F.zeroifnull(F.sum(size).over(window)))
    joined_df = lookup(
        local_offsets, bucket_totals.reduced(bucket_offsets), bucket_keys, like=df
    )
    return joined_df.withColumn("start", F.expr("before + start")).drop("run", "before")
