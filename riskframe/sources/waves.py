"""Yearly survey tables brought onto one set of variables.

Column names change from year to year, and a name can hold another question in
another year.  A declared map says which column holds a variable in which year;
only the map is trusted, never a name that happens to match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NOT_ASKED = "-"


def declared_columns(wave_columns: DataFrame) -> dict[int, dict[str, str]]:
    """For every wave, the column of each variable; variables that were not asked are left out.

    The map has one row per variable and wave, so it is small and read whole.
    Raises an error if a variable has no entry for some wave, or two, or if two
    variables claim the same column.
    """
    rows = [tuple(r) for r in wave_columns.select("variable", "wave", "column_name").distinct().collect()]
    waves, variables = {w for _, w, _ in rows}, {v for v, _, _ in rows}
    found = {(v, w): c for v, w, c in rows}
    if len(found) < len(rows):
        raise ValueError("a variable is declared twice for the same wave")
    gaps = sorted(f"{v} in {w}" for v in variables for w in waves if (v, w) not in found)
    if gaps:
        raise ValueError(f"the map says nothing about {', '.join(gaps)}")
    out = {w: {v: found[v, w] for v in sorted(variables) if found[v, w] != NOT_ASKED} for w in sorted(waves)}
    for wave, columns in out.items():
        if len(set(columns.values())) < len(columns):
            raise ValueError(f"wave {wave}: two variables are declared for the same column")
    return out


def stack_waves(tables: dict[int, DataFrame], columns: dict[int, dict[str, str]], key: str, schema: StructType,
                ignore: tuple[str, ...] = ()) -> DataFrame:
    """All years' rows with ``wave``, the key and the variables that every year asked.

    ``columns`` comes from :func:`declared_columns`.  Variables take their type
    from ``schema``; a value that does not fit it stops the query.  A column
    that a year's table has but the map does not declare raises an error unless
    ``ignore`` names it, and so does a declared column that the table lacks.
    """
    for wave, table in tables.items():
        if wave not in columns:
            raise ValueError(f"the map does not cover wave {wave}")
        declared = {key, *columns[wave].values()}
        undeclared = [c for c in table.columns if c not in declared and c not in ignore]
        if undeclared:
            raise ValueError(f"wave {wave}: undeclared columns {', '.join(undeclared)}")
        missing = sorted(declared - set(table.columns))
        if missing:
            raise ValueError(f"wave {wave}: declared columns {', '.join(missing)} are missing")
    common = set.intersection(*[set(columns[w]) for w in tables])
    ordered = [f for f in schema.fields if f.name in common]
    if len(ordered) < len(common):
        raise ValueError(f"no type is known for {', '.join(sorted(common - set(schema.names)))}")
    parts = [table.select(F.lit(wave).alias("wave"), key, *[F.col(columns[wave][f.name]).cast(f.dataType).alias(f.name) for f in ordered])
             for wave, table in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)
