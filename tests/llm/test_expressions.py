"""Tests for array and span expressions against pure Python equivalents."""

from itertools import accumulate

from pyspark.sql.functions import col, greatest

from vulnscope.llm.expressions import extract_spans, prefix_scan


def test_prefix_scan_computes_running_sum_and_max_for_any_length(spark):
    arrays = [
        [n * 7 % 11 for n in range(size)]
        for size in (0, 1, 2, 3, 4, 5, 8, 9, 1024, 1025)
    ]
    df = spark.createDataFrame(zip(arrays), "numbers array<int>")
    numbers = col("numbers")
    result_df = df.select(numbers, prefix_scan(numbers), prefix_scan(numbers, greatest))
    for array, sums, maxima in result_df.collect():
        assert (sums, maxima) == (list(accumulate(array)), list(accumulate(array, max)))


def test_extract_spans_slices_by_code_point_across_chunks(spark):
    text = "aé\n\U0001f433" * 128
    spans = [(0, 0), (0, 512), (255, 257), (256, 256), (3, 4), (511, 512), (512, 512)]
    schema = "text string, spans array<struct<start: int, end: int>>"
    df = spark.createDataFrame([(text, spans), ("", [(0, 0)])], schema)
    substrings = [
        row[0] for row in df.select(extract_spans(col("text"), col("spans"))).collect()
    ]
    assert substrings == [[text[start:end] for start, end in spans], [""]]
