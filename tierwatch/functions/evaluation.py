"""Control how Spark evaluates expensive expressions, such as the cell parsers, without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def isolate_codegen(expr: Column) -> Column:
    """Repeat ``expr`` so that subexpression elimination moves it into its own generated method.

    Five parsers in a single method take seconds to compile and approach the JVM's method size limit.
    """
    return F.greatest(expr, expr)


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to block predicate pushdown. Alias it in a ``select``, then filter.

    Spark pushes a filter below the projection that computes its column by copying the expression into the
    filter, which doubles the work per row. A filter cannot be pushed below a generator.
    """
    return F.explode(F.array(expr))


def drop_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows like ``df.dropna(subset=columns)``, without pushdown re-evaluating expensive columns."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    other_columns = [column for column in df.columns if column not in columns]
    non_null_df = df.selectExpr(
        f"inline(IF({all_not_null}, array(struct({', '.join(columns)})), NULL))",
        *other_columns,
    )
    return non_null_df.selectExpr(*df.columns)
