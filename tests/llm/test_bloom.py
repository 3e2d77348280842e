import pytest
from pyspark.sql import functions as F

from skyreckon.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    "bits, most_errors", [(0, 20_000), (200_000, 400), (20_000_000, 0)]
)
def test_no_false_negatives_and_bounded_false_positives(spark, bits, most_errors):
    keys_df = spark.range(40_000).toDF("key")
    bloom_filter = BloomFilter.build(keys_df.filter("key % 2 = 0"), bits, hashes=4)
    matched_df = keys_df.filter(bloom_filter.might_contain(F.col("key")))
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(key % 2 = 0)", "count_if(key % 2 = 1)"
    ).first()
    assert true_positives == 20_000 and false_positives <= most_errors


def test_empty_filter_matches_nothing_and_is_omitted_from_explain_output(spark, capsys):
    keys_df = spark.range(1000).toDF("key")
    bloom_filter = BloomFilter.build(keys_df.filter("key < 0"), 1_000_000, hashes=4)
    matched_df = keys_df.filter(bloom_filter.might_contain(F.col("key")))
    matched_df.explain("formatted")
    assert matched_df.isEmpty() and len(capsys.readouterr().out) < 10_000
