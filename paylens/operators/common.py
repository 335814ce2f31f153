"""Small join helpers shared by the grouped operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import new_work_folder, remove_work_folder

_made_on_the_way: ContextVar[list[str] | None] = ContextVar("made_on_the_way", default=None)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Group keys may legitimately be NULL (a NULL flag is its own group), which a
    plain equality join would silently drop.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a table under the shared folder and read it back.

    For small intermediate tables that a plan reads several times (per-group
    statistics, bracket cells): without it, every reader would recompute them
    from the full input. The rows are computed exactly once (a reliable RDD
    checkpoint would compute them twice unless cached), the lineage is cut,
    and the files sit in the folder the session names in
    ``spark.checkpoint.dir``, so a lost executor loses nothing.
    """
    path = new_work_folder(df.sparkSession, label)
    if (made := _made_on_the_way.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_only(spark: SparkSession, build: Callable[[], DataFrame], label: str = "stage") -> DataFrame:
    """Materialize what ``build()`` returns, then remove the tables that ``materialize`` made for it.

    Only the result outlives the call, so ``build`` must not hand out its intermediate tables in other ways.
    """
    made: list[str] = []
    outer = _made_on_the_way.set(made)
    try:
        result = build()
    finally:
        _made_on_the_way.reset(outer)
    result = materialize(result, label)
    for path in made:
        remove_work_folder(spark, path)
    return result
