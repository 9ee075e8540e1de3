"""Profile the JSON paths and types in scanner reports to detect schema drift."""

from collections import Counter, defaultdict
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline

from vulnscope.ingest import strict_json
from vulnscope.schemas import ATTEMPT_KEY

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNTS_TYPE = (
    "array<struct<json_path: string, json_type: string, occurrences: bigint>>"
)
_PATH_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"json_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def report_schema_census(attempts: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON path and type, and the attempts that contain it.

    Each report is reduced to its few dozen distinct paths before deliveries are deduplicated, so
    the raw JSON is never shuffled.
    """
    return (
        attempts.where(col("report_json").isNotNull())
        .select(*ATTEMPT_KEY, _count_json_paths(col("report_json")).alias("counts"))
        .dropDuplicates(ATTEMPT_KEY)
        .select(inline("counts"))
        .groupBy("json_path", "json_type")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("reports"))
    )


def _count_json_paths(json_col: Column) -> Column:
    """Count values by path and type. The result is empty unless the input is one strict JSON value.

    Uses a Python UDF because built-in Spark functions cannot traverse arbitrarily nested JSON.
    """

    def count_paths(report: str) -> list[tuple[bytes, str, int]]:
        try:
            stack = [("$", [strict_json.parse(report)])]
        except ValueError:
            return []
        counts = Counter()
        while stack:
            path, values = stack.pop()
            types = list(map(type, values))
            for py_type in set(types):
                counts[
                    path.encode(errors="replace"), _JSON_TYPES[py_type]
                ] += types.count(py_type)
            if dict in types:
                values_by_key = defaultdict(list)
                for value in [value for value in values if isinstance(value, dict)]:
                    for key, child in value.items():
                        values_by_key[key].append(child)
                stack += [
                    (f"{path}.{key}", children)
                    for key, children in values_by_key.items()
                ]
            if list in types:
                arrays = [value for value in values if isinstance(value, list)]
                stack.append((f"{path}[]", list(chain.from_iterable(arrays))))
        return [(*key, occurrences) for key, occurrences in counts.items()]

    @arrow_udf(_PATH_COUNTS_TYPE)
    def count_paths_udf(reports: pa.Array) -> pa.Array:
        return pa.array(
            [count_paths(report.as_py()) for report in reports], _PATH_COUNTS_ARROW_TYPE
        )

    return count_paths_udf(json_col)
