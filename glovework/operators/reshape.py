"""Reshaping operators: unpivot wide tables, split matches into home and away rows, and map cells to columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
)


def quoted(*parts: str) -> str:
    """Quote a simple or qualified SQL identifier, preserving dots and backticks within each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def select_without_inlining(
    df: DataFrame, keep_cols: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Select `keep_cols` and `columns`, evaluating each of `columns` only once per row.

    After a plain select, Spark inlines a column's expression into every downstream filter on it, which repeats
    expensive parsing. A single-element generator acts as an optimization barrier.
    """
    return df.select(*keep_cols, inline(F.array(struct(*columns))))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    measure_cols: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `measure_cols` to one row per non-null value, with the source column name in `variable_col`."""
    long_df = df.unpivot(
        [*map(quoted, id_cols)], [*map(quoted, measure_cols)], variable_col, value_col
    )
    return long_df.filter(isnotnull(quoted(value_col)))


def melt_except(
    df: DataFrame, id_cols: Sequence[str], variable_col: str, value_col: str
) -> DataFrame:
    """Unpivot every column except `id_cols`, so that new measure columns need no code change."""
    return melt(
        df,
        id_cols,
        [name for name in df.columns if name not in id_cols],
        variable_col,
        value_col,
    )


def unpivot_home_away(
    df: DataFrame,
    keep_cols: Sequence[str],
    column_pairs: Mapping[str, tuple[str, str]],
    side_col: str = "venue",
) -> DataFrame:
    """Unpivot each match into a `home` and an `away` row in a single scan.

    `column_pairs` maps each output column to its (home, away) source columns.
    """
    home, away = (
        ", ".join(f"{pair[index]} AS {name}" for name, pair in column_pairs.items())
        for index in (0, 1)
    )
    structs_sql = (
        f"struct('home' AS {side_col}, {home}), struct('away' AS {side_col}, {away})"
    )
    return df.selectExpr(*map(quoted, keep_cols), f"inline(array({structs_sql}))")


def explode_zipped(
    df: DataFrame,
    keep_cols: Sequence[str],
    arrays: Mapping[str, Column],
    position_col: str,
) -> DataFrame:
    """Zip `arrays` and explode them to one row per position, padding shorter arrays with nulls."""
    zipped = arrays_zip(*[array.alias(name) for name, array in arrays.items()])
    exploded_df = df.select(
        *keep_cols, posexplode(zipped).alias(position_col, "_elements")
    )
    return exploded_df.select(*keep_cols, position_col, "_elements.*")


def explode_rows(df: DataFrame, keep_cols: Sequence[str], rows: Column) -> DataFrame:
    """Explode a grid's `rows` into a `cells` column, with the row index in `row_pos`.

    Indexes start at 0, or at `first_row` if `df` contains grid chunks.
    """
    row_offset = "first_row" if "first_row" in df.columns else "0L"
    exploded_df = df.select("*", posexplode(rows).alias("_position", "cells"))
    return exploded_df.selectExpr(
        *map(quoted, keep_cols), f"{row_offset} + _position AS row_pos", "cells"
    )


def explode_grid_by_position(
    df: DataFrame, keep_cols: Sequence[str], rows: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Explode a grid and map its cells to `output_cols` by position."""
    cell_exprs = [
        f"get(cells, {position}) AS {quoted(name)}"
        for position, name in enumerate(output_cols)
    ]
    return explode_rows(df, keep_cols, rows).selectExpr(
        *map(quoted, keep_cols), "row_pos", *cell_exprs
    )


def explode_grid_by_header(
    df: DataFrame,
    keep_cols: Sequence[str],
    header: Column,
    rows: Column,
    labels: Mapping[str, str],
    unmapped_col: str | None = None,
) -> DataFrame:
    """Explode a grid and map its cells to columns using each source's header, regardless of column order.

    `labels` maps each output column to its header text. The first match is used, and columns missing from the
    source are null. `unmapped_col` names an optional array column with the `header` and `value` of unmapped cells.
    """
    # Exploding a single-element array evaluates the lookup once per source rather than once per row.
    lookup = transform(
        F.array(header),
        lambda texts: struct(texts, _label_positions(texts, list(labels.values()))),
    )
    indexed_df = df.select("*", inline(lookup).alias("_header", "_positions"))
    cell_exprs = [
        f"get(cells, _positions[{index}]) AS {quoted(name)}"
        for index, name in enumerate(labels)
    ]
    if unmapped_col:
        labelled_cells = (
            "zip_with(_header, cells, (header, value) -> struct(header, value))"
        )
        cell_exprs.append(
            f"filter({labelled_cells}, (cell, place) -> NOT array_contains(_positions, place)) AS {quoted(unmapped_col)}"
        )
    exploded_df = explode_rows(indexed_df, [*keep_cols, "_header", "_positions"], rows)
    return exploded_df.selectExpr(*map(quoted, keep_cols), "row_pos", *cell_exprs)


def strip_links(df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Replace each text-and-link struct in `link_cols` with its `text` field."""
    return df.selectExpr(
        *[
            f"{name}.text AS {name}" if name in link_cols else quoted(name)
            for name in df.columns
        ]
    )


def _label_positions(header: Column, labels: list[str]) -> Column:
    return transform(
        lit(labels), lambda label: array_position(header, label).cast("int") - 1
    )
