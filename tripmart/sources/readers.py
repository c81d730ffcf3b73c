"""Reading raw trip and zone files into bronze tables.

Raw feeds drift between deliveries: a column may change from bigint to a
whole-valued double, or change the case of its name. Spark cannot read such
files as one relation (a plain read, ``mergeSchema`` and an explicit schema
all fail on a long/double clash), so files are grouped by schema, each group
is read on its own, and the groups are combined by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files whose schemas are read side by side.
FOOTERS_AT_ONCE = 16


def column_map(df: DataFrame) -> dict[str, str]:
    """Lower-cased column name to the name as spelled in ``df``."""
    return {c.lower(): c for c in df.columns}


def col_ci(df: DataFrame, name: str) -> Column:
    """The column of ``df`` named ``name``, compared without case."""
    actual = column_map(df).get(name.lower())
    if actual is None:
        raise KeyError(f"no column {name!r} in {df.columns}")
    return df[actual]


def _distinct_paths(paths: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for p in paths:
        seen.setdefault(p, None)
    return list(seen)


def _widen(column: str, types: Sequence[T.DataType]) -> T.DataType:
    """The number type that holds every value of the given types, or the one type that all have."""
    names = {t.simpleString() for t in types}
    if len(names) == 1:
        return types[0]
    integral = {"tinyint", "smallint", "int", "bigint"}
    if names <= integral:
        return T.LongType()
    if names <= integral | {"float", "double"}:
        return T.DoubleType()
    raise TypeError(f"files hold column {column!r} as {', '.join(sorted(names))}; name its type in casts")


def union_drifting(
    frames: Sequence[DataFrame],
    casts: Mapping[str, str] | None = None,
    lower_names: bool = True,
) -> DataFrame:
    """Combine frames whose column names differ in case and types in width.

    Columns are matched by lower-cased name. A column missing from a frame is
    NULL there. ``casts`` fixes the output type of named columns (for example
    a count that one file holds as a whole-valued double); other columns take
    the narrowest number type that holds every frame's values, and any other
    clash of types raises.
    """
    casts = {k.lower(): v for k, v in (casts or {}).items()}
    order: list[str] = []
    spelled: dict[str, str] = {}
    types: dict[str, list[T.DataType]] = {}
    for f in frames:
        for field in f.schema.fields:
            key = field.name.lower()
            if key not in types:
                order.append(key)
                spelled[key] = field.name
                types[key] = []
            types[key].append(field.dataType)
    out_types = {k: casts.get(k) or _widen(k, v) for k, v in types.items()}
    aligned = []
    for f in frames:
        cmap = column_map(f)
        cols = []
        for key in order:
            name = key if lower_names else spelled[key]
            src = f[cmap[key]] if key in cmap else F.lit(None)
            cols.append(src.cast(out_types[key]).alias(name))
        aligned.append(f.select(*cols))
    out = aligned[0]
    for a in aligned[1:]:
        out = out.unionByName(a)
    return out


def load_parquet_files(
    spark: SparkSession,
    paths: Iterable[str],
    casts: Mapping[str, str] | None = None,
    lower_names: bool = False,
) -> DataFrame:
    """Read many Parquet files as one table, whatever their schema drift.

    Each distinct path is read once. Files are grouped by schema (names
    compared exactly, types as written) so that the plan holds one scan per
    schema, not one per file.
    """
    paths = _distinct_paths(paths)
    if not paths:
        raise ValueError("no files to load")
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda p: spark.read.parquet(p).schema.simpleString(), paths))
    for p, schema in zip(paths, schemas):
        groups.setdefault(schema, []).append(p)
    frames = [spark.read.parquet(*ps) for ps in groups.values()]
    if len(frames) == 1 and not casts and not lower_names:
        return frames[0]
    return union_drifting(frames, casts=casts, lower_names=lower_names)


def load_csv_lookup(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read headed CSV files with inferred column types."""
    paths = _distinct_paths(paths)
    return spark.read.csv(paths, header=True, inferSchema=True)
