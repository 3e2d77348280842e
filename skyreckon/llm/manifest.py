"""Build a Merkle manifest of a dataset: one root hash, and a short inclusion proof for each row.

Each group of rows, such as a source, has its own tree, and the roots of those trees are the leaves
of a top-level tree. A leaf's position comes from a rank query on id bitmaps, which avoids sorting
the rows. Leaves are grouped into pages by position divided by page size and collected into slot
arrays, and each page is reduced by several levels at once. The page roots become the nodes of the
next tier, so each shuffle is hundreds of times smaller than the previous one, and no task holds more
than one page of a group. A top-down pass then gives each page its proof path to the root.

Digests are lowercase hex SHA-256, and parents hash the hex strings of their children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.functions.columns import computed_once, require_columns
from skyreckon.llm.frames import column, temp_column_name
from skyreckon.llm.rank_index import find_missing_ids, build_bitmaps, with_ranks
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_totals
from skyreckon.runtime import SizedTable, materialize_with_size, materialize
from skyreckon.sources import files
from skyreckon.sources.tables import write_table

_PROOF_PATH_TYPE = "array<struct<left: string, right: string>>"
_PROOF_COLUMNS = ("leaf", "subroot", "root", "proof", "folded_root", "verified")


@dataclass(frozen=True)
class MerkleLayout:
    """Merkle tree configuration: leaf columns, children per parent, and levels per page."""

    key: str
    group: str
    fields: Sequence[str]
    arity: int
    height: int

    @property
    def slots(self) -> int:
        return self.arity**self.height

    def leaf_columns(self) -> dict[str, Column]:
        """Return the ``tree``, ``id`` and ``digest`` expressions. The null group sorts first."""
        encoded_fields = []
        for name in self.fields:
            value = column(name).cast("string")
            encoded_fields.append(
                F.nvl(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            )
        return {
            "tree": F.nvl(
                F.concat(F.lit("+"), column(self.group).cast("string")), F.lit("")
            ),
            "id": column(self.key).cast("long"),
            "digest": F.sha2(F.concat(*encoded_fields), 256),
        }


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` (None for an empty dataset) and the tables used to look up proofs."""

    layout: MerkleLayout
    root: str | None
    bitmaps: SizedTable
    pages: SizedTable

    def save(self, folder: str) -> None:
        """Write the manifest, overwriting any existing one. No document text is stored."""
        metadata = {"layout": asdict(self.layout), "root": self.root}
        for name, table in {"bitmaps": self.bitmaps, "pages": self.pages}.items():
            write_table(table.frame, f"{folder}/{name}")
            metadata[name] = [table.rows, table.size]
        files.write_json(
            self.pages.frame.sparkSession, f"{folder}/_manifest.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = files.read_json(spark, f"{folder}/_manifest.json")
        tables = [
            SizedTable(spark.read.parquet(f"{folder}/{name}"), *metadata[name])
            for name in ("bitmaps", "pages")
        ]
        return cls(MerkleLayout(**metadata["layout"]), metadata["root"], *tables)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "source",
    arity: int = 2,
    page_slots: int = 256,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, and combine the leaves into one Merkle root.

    A field is encoded as ``-`` if null, and otherwise as its UTF-8 byte count, a colon and its text.
    Leaves are ordered by integer id within their group, and groups bytewise with null first. Every
    ``arity`` consecutive nodes (possibly fewer at the end) are hashed into a parent until one node
    remains. ``page_slots`` only affects how the work is partitioned.

    Rows with a null id are skipped. Rows with the same group and id are deduplicated to the minimum
    digest, so exact duplicates pass verification and a conflicting row fails. Empty and null strings
    hash differently, long strings are not truncated, and an empty DataFrame has no root.
    """
    require_columns(df, [key, group, *fields])
    if not fields or not 2 <= arity <= page_slots:
        raise ValueError(
            "A leaf needs fields, and the arity must lie between 2 and page_slots"
        )
    layout = MerkleLayout(
        key, group, list(fields), arity, len(_level_strides(page_slots + 1, arity)) - 1
    )
    leaf_cols = layout.leaf_columns()
    hashed = materialize_with_size(
        df.select(*leaf_cols.values()).toDF(*leaf_cols).filter("id IS NOT NULL")
    )
    bitmaps = materialize_with_size(build_bitmaps(hashed.frame, "tree", "id"))
    leaves = hashed.frame
    tree_stats = bitmaps.frame.filter("ranks[0] = 0").selectExpr(
        "count(1)", "max(total)", "sum(total)"
    )
    num_trees, max_tree_size, num_leaves = tree_stats.fillna(0).first()
    if num_leaves < hashed.rows:
        leaves = leaves.groupBy("tree", "id").agg(F.min("digest").alias("digest"))

    tiers = _build_tiers(
        with_ranks(leaves, bitmaps, "tree", "id", "position"), max_tree_size, layout
    )
    subroots = tiers[-1].reduced(tiers[-1].frame.select("tree", "digest"))
    subroots = running_totals(subroots, [], ["tree"], F.lit(1)).selectExpr(
        "tree AS name", "digest", "'' AS tree", "before AS position", "total"
    )
    subroots = materialize_with_size(subroots).frame
    *upper_tiers, root_tier = _build_tiers(subroots, num_trees, layout)
    (root,) = root_tier.frame.select("digest").first() or [None]

    root_page = root_tier.frame.withColumns(
        {"path": F.array().cast(_PROOF_PATH_TYPE), "subroot": F.lit("")}
    )
    paths = _with_proof_paths(
        subroots, _propagate_paths(upper_tiers, root_page, layout), layout
    )
    paths = paths.selectExpr("name AS tree", "digest AS subroot", "path")
    pages = _propagate_paths(tiers[:-1], tiers[-1].frame.join(paths, "tree"), layout)
    return Manifest(layout, root, bitmaps, pages)


def verify_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against a manifest, using the proof stored for its group and id.

    Adds the stored ``leaf``, ``subroot``, ``root`` and ``proof``, which lists the ``left`` and
    ``right`` sibling digests at each level. ``folded_root`` is recomputed from the row's current
    values and that proof, and ``verified`` is true if it equals the root. Rows absent from the
    manifest have no proof and fail verification. Duplicate rows get the same result, and empty input
    gives empty output. Text columns are shuffled only if the caller keeps them.
    """
    layout = manifest.layout
    input_cols = [name for name in df.columns if name not in _PROOF_COLUMNS]
    require_columns(df, [layout.key, layout.group, *layout.fields])
    passthrough_cols = {temp_column_name(): column(name) for name in input_cols}
    projection = passthrough_cols | layout.leaf_columns()
    hashed_df = df.select(*projection.values()).toDF(*projection)
    hashed_df = with_ranks(hashed_df, manifest.bitmaps, "tree", "id", "position")
    root_expr = "aggregate(path, digest, (node, run) -> sha2(concat(run.left, node, run.right), 256))"
    return (
        computed_once(
            _with_proof_paths(hashed_df, manifest.pages, layout), ["path", "leaf"]
        )
        .withColumns(
            {
                "root": F.lit(manifest.root).cast("string"),
                "folded_root": F.expr(root_expr),
            }
        )
        .withColumns(
            {"proof": F.col("path"), "verified": F.expr("(folded_root = root) IS TRUE")}
        )
        .select(*passthrough_cols, *_PROOF_COLUMNS)
        .toDF(*input_cols, *_PROOF_COLUMNS)
    )


def find_missing_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the id, group and stored ``leaf`` of each manifest row that is missing from ``df``.

    A dataset is intact if the result is empty and all its rows pass :func:`verify_rows`. Only ids
    and groups (cast to string) are read. A row whose group changed is missing from its old group.
    Duplicates and rows with a null id are ignored. If ``df`` is empty, every row is missing.
    """
    layout = manifest.layout
    leaf_cols = manifest.layout.leaf_columns()
    require_columns(df, [layout.key, layout.group])
    present_ids = (
        df.select(leaf_cols["tree"], leaf_cols["id"])
        .toDF("tree", "id")
        .filter("id IS NOT NULL")
    )
    missing_ids = materialize(
        find_missing_ids(manifest.bitmaps.frame, present_ids, "tree", "id")
    )
    missing_ids = with_ranks(missing_ids, manifest.bitmaps, "tree", "id", "position")
    return (
        _with_proof_paths(missing_ids, manifest.pages, layout)
        .selectExpr("id", "substr(nullif(tree, ''), 2)", "leaf")
        .toDF(layout.key, layout.group, "leaf")
    )


def _level_strides(num_nodes: int, arity: int) -> list[int]:
    """Return the powers of ``arity`` below ``num_nodes``, one for each tree level required."""
    return [
        arity**level
        for level in range(num_nodes.bit_length())
        if arity**level < num_nodes
    ]


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, layout: MerkleLayout
) -> list[SizedTable]:
    """Build tiers of pages bottom-up until each tree fits in a single page."""
    tiers = []
    for _ in _level_strides(max(max_tree_size, 2), layout.slots):
        tiers.append(materialize_with_size(_build_pages(nodes, layout)))
        page_count_expr = f"(total - 1) div {layout.slots} + 1 AS total"
        nodes = tiers[-1].frame.selectExpr(
            "tree", "page AS position", "digest", page_count_expr
        )
    return tiers


def _build_pages(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Group nodes into pages, and compute each page's ``levels`` and root ``digest``.

    The number of levels depends on the size of the whole tree, so a single-node page is hashed too.
    """
    arity, slots = layout.arity, layout.slots
    strides = ", ".join(map(str, _level_strides(slots, arity)))
    parents_expr = f"""transform(sequence(1, size(element_at(below, -1)), {arity}),
        first -> sha2(array_join(slice(element_at(below, -1), first, {arity}), ''), 256))"""
    levels_expr = f"""aggregate(filter(array({strides}), width -> width < total),
        array(transform(sequence(0L, size(slots) - 1), slot -> slots[slot])),
        (below, width) -> array_append(below, {parents_expr}))"""
    return (
        nodes.groupBy("tree", F.expr(f"position div {slots} AS page"), "total")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(position % {slots}, digest))) AS slots"
            )
        )
        .transform(computed_once, ["slots"])
        .withColumn("levels", F.expr(levels_expr))
        .selectExpr(
            "tree",
            "page",
            "total",
            "slice(levels, 1, size(levels) - 1) AS levels",
            "element_at(levels, -1)[0] AS digest",
        )
    )


def _propagate_paths(
    tiers: list[SizedTable], pages: DataFrame, layout: MerkleLayout
) -> SizedTable:
    """Propagate the proof ``path`` and ``subroot`` from ``pages`` down to the lowest tier."""
    for tier in reversed(tiers):
        nodes = tier.frame.selectExpr(
            "tree", "page AS position", "digest", "levels AS own"
        )
        pages = _with_proof_paths(
            nodes, _materialize_pages(pages), layout
        ).withColumnsRenamed({"position": "page", "own": "levels"})
    return _materialize_pages(pages)


def _materialize_pages(pages: DataFrame) -> SizedTable:
    return materialize_with_size(
        pages.select("tree", "page", "levels", "subroot", "path")
    )


def _with_proof_paths(
    nodes: DataFrame, pages: SizedTable, layout: MerkleLayout
) -> DataFrame:
    """Add each node's stored digest as ``leaf``, and its ``path`` through its page to the root."""
    slot = f"int(position % {layout.slots})"
    proof_steps = []
    for level, stride in enumerate(_level_strides(layout.slots, layout.arity)):
        digests = f"get(levels, {level})"
        index = f"int({slot} div {stride})"
        num_left = f"{index} % {layout.arity}"
        left = f"slice({digests}, {index} - {num_left} + 1, {num_left})"
        right = f"slice({digests}, {index} + 2, {layout.arity - 1} - {num_left})"
        proof_steps.append(
            f"struct(array_join({left}, '') AS left, array_join({right}, '') AS right)"
        )
    proof_cols = {
        "path": F.expr(
            f"concat(slice(array({', '.join(proof_steps)}), 1, array_size(levels)), path)"
        ),
        "leaf": F.expr(f"coalesce(get(get(levels, 0), {slot}), subroot)"),
    }
    paged_df = nodes.withColumn("page", F.expr(f"position div {layout.slots}"))
    return (
        lookup(paged_df, pages, ["tree", "page"])
        .withColumns(proof_cols)
        .drop("page", "levels")
    )
