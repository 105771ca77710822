"""Topic modelling of an unlabelled corpus by non-negative matrix factorization (NMF) of its TF-IDF matrix.

The factorization files ~ mixtures x themes is fitted by alternating least squares (Berry et al., 2007). Both factors
are tables with one row per file or word and one column per theme. Each is solved from the other by a join with the
matrix and a partial aggregation. The matrix is shuffled once, into blocks of files; after that only the factors are
shuffled or broadcast. Only each factor's totals and themes x themes Gram matrix are collected to the driver.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.skew import (
    SALT,
    find_hot_keys,
    null_safe_join,
    salt_hot_keys,
    with_group_totals,
)
from linetally.operators.words import count_words_per_file
from linetally.session import overridden
from linetally.sinks.tables import replace_table
from linetally.storage import paths
from linetally.storage.scratch import Measured, checkpoint, measure

THEME_WORDS = "theme_words"
MIXES = "mixes"

# Convergence tolerance for the relative change in the explained sum of squares between iterations.
_SETTLED = 5e-4
# Larger blocks reuse each word's factor row across more cells, but a task holds a row per word or file in its block.
_BLOCK_CELLS = 4_000_000


@dataclass(frozen=True)
class _Factor:
    """A factor matrix with a ``key`` column, one column per theme, and the aggregates computed by ``of``."""

    table: Measured
    key: str
    themes: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, theme_cols: dict[str, Column], fit: Column
    ) -> "_Factor":
        """Build a factor. ``fit`` is a row's contribution to the inner product of the matrix and its approximation."""
        sums = {name: F.sum(name) for name in (*theme_cols, "fit")}
        gram_entries = {
            f"{a}_{b}": F.sum(F.col(a) * F.col(b))
            for a, b in product(theme_cols, theme_cols)
        }
        table = df.select(
            key,
            *[value.alias(name) for name, value in theme_cols.items()],
            fit.alias("fit"),
        )
        return cls(
            measure(table, **sums, **gram_entries).select(key, *theme_cols),
            key,
            list(theme_cols),
        )

    def total(self, name: str) -> float:
        return self.table.totals[name] or 0.0

    @property
    def gram(self) -> np.ndarray:
        return np.array(
            [[self.total(f"{a}_{b}") for b in self.themes] for a in self.themes]
        )


@dataclass(frozen=True)
class _Matrix:
    """A sparse matrix with one partition per ``block``. ``keys`` holds each key column's distinct values per block."""

    cells: DataFrame
    keys: dict[str, DataFrame]
    blocks: int

    @classmethod
    def of(cls, cells: DataFrame, size: int, hot_files: DataFrame) -> "_Matrix":
        """Partition approximately ``size`` cells into blocks by file, salting ``hot_files`` across blocks."""
        spark = cells.sparkSession
        num_blocks = max(
            spark.sparkContext.defaultParallelism, size // _BLOCK_CELLS + 1
        )
        # Spark only reuses this partitioning in a join if the block column is non-nullable.
        block = F.coalesce(
            F.pmod(F.hash("source_file", SALT), F.lit(num_blocks)), F.lit(0)
        )
        blocked_cells = (
            salt_hot_keys(cells, hot_files, ["source_file"])
            .withColumn("block", block)
            .drop(SALT)
        )
        # Disable adaptive query execution so that the checkpoint preserves its partitioning metadata.
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            blocked_cells = checkpoint(
                blocked_cells.repartitionById(num_blocks, "block")
            )
        keys = {
            key: checkpoint(blocked_cells.select("block", key).distinct())
            for key in ("source_file", "word")
        }
        return cls(blocked_cells, keys, num_blocks)

    def joined_with(self, factor: _Factor) -> DataFrame:
        """Join cells to their factor rows. Broadcast the factor if it fits, or shuffle the rows each block needs."""
        if factor.table.fits_broadcast:
            return null_safe_join(
                self.cells, F.broadcast(factor.table.df), [factor.key]
            )
        factor_rows = null_safe_join(
            self.keys[factor.key], factor.table.df, [factor.key]
        ).repartitionById(self.blocks, "block")
        return null_safe_join(
            self.cells, factor_rows.hint("shuffle_hash"), ["block", factor.key]
        )


def discover_themes(
    lines: DataFrame,
    output: str,
    themes: int = 6,
    top_words: int = 10,
    iterations: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Discover themes, writing their word weights to ``theme_words`` and each file's theme mixture to ``mixes``.

    Every word in the corpus has a weight in every theme. Returns ``[source_file, theme, share, theme_words]``. A
    file's shares sum to 1 and are uniform if it has no words.
    """
    if min(themes, iterations) < 1:
        raise ValueError(
            f"themes and iterations must be at least 1, not {themes} and {iterations}"
        )
    word_counts = measure(count_words_per_file(lines))
    file_names = word_counts.df.select("source_file").distinct()
    matrix = _Matrix.of(
        _build_normalized_term_matrix(word_counts.df, file_names.count()),
        word_counts.rows,
        find_hot_keys(word_counts.df, ["source_file"]),
    )
    file_factor, word_factor = _fit(matrix, themes, iterations, seed)

    weights = replace_table(
        _compute_word_distributions(word_factor), paths.join(output, THEME_WORDS)
    )
    mixtures = replace_table(
        _compute_theme_mixtures(file_names, file_factor, word_factor),
        paths.join(output, MIXES),
    )
    # Spark applies the per-theme limit within each task before the window shuffle.
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("weight"), "word")
    )
    top_ranked_words = (
        weights.filter(F.col("weight") > 0)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_words)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = top_ranked_words.groupBy("theme").agg(sorted_words.alias("theme_words"))
    return mixtures.join(F.broadcast(labels), "theme", "left").select(
        "source_file", "theme", "share", "theme_words"
    )


def _build_normalized_term_matrix(word_counts: DataFrame, file_count: int) -> DataFrame:
    """Return TF-IDF weights as ``[source_file, word, weight]``, L2-normalized per file.

    Very common and very rare words carry little information about a theme, so they get lower but nonzero weights.
    """
    with_doc_freq = with_group_totals(
        word_counts.filter(F.col("word").isNotNull()), ["word"], files=F.count("*")
    )
    weight = (
        F.log1p("cnt") * F.log((file_count + 1) / F.col("files")) * F.log1p("files")
    )
    cells = with_doc_freq.select("source_file", "word", weight.alias("weight"))
    with_norms = with_group_totals(
        cells, ["source_file"], norm=F.sqrt(F.sum(F.col("weight") ** 2))
    )
    return with_norms.select(
        "source_file", "word", (F.col("weight") / F.col("norm")).alias("weight")
    )


def _fit(
    matrix: _Matrix, themes: int, iterations: int, seed: int
) -> tuple[_Factor, _Factor]:
    """Fit the file and word factors. Hash-based initialization keeps task retries deterministic."""
    initial_weights = {
        f"theme{theme}": F.xxhash64("word", F.lit(theme), F.lit(seed)) / 2.0**64 + 0.5
        for theme in range(themes)
    }
    word_factor = _Factor.of(
        matrix.keys["word"].select("word").distinct(),
        "word",
        initial_weights,
        F.lit(0.0),
    )
    explained = 0.0
    for _ in range(iterations):
        file_factor = _solve_factor(matrix, word_factor, "source_file")
        word_factor = _solve_factor(matrix, file_factor, "word")
        prev_explained = explained
        explained = (
            2 * word_factor.total("fit") - (file_factor.gram * word_factor.gram).sum()
        )
        if abs(explained - prev_explained) <= _SETTLED * abs(explained):
            break
    return file_factor, word_factor


def _solve_factor(matrix: _Matrix, fixed_factor: _Factor, key: str) -> _Factor:
    """Solve the least-squares factor for ``key``, clipping negative values to zero."""
    joined = matrix.joined_with(fixed_factor)
    weighted_sums = joined.groupBy(key).agg(
        *[
            F.sum(F.col("weight") * F.col(theme)).alias(theme)
            for theme in fixed_factor.themes
        ]
    )
    theme_cols = {
        theme: F.greatest(
            sum(
                F.col(other_theme) * coef
                for other_theme, coef in zip(fixed_factor.themes, row)
            ),
            F.lit(0.0),
        )
        for theme, row in zip(
            fixed_factor.themes, np.linalg.pinv(fixed_factor.gram, rcond=1e-10).tolist()
        )
    }
    return _Factor.of(
        weighted_sums,
        key,
        theme_cols,
        sum(F.col(theme) * value for theme, value in theme_cols.items()),
    )


def _compute_word_distributions(word_factor: _Factor) -> DataFrame:
    """Normalize each theme's weights into a distribution over words."""
    weights = F.array(
        *[
            F.col(theme) / (word_factor.total(theme) or 1.0)
            for theme in word_factor.themes
        ]
    )
    return word_factor.table.df.select(
        "word", F.posexplode(weights).alias("theme", "weight")
    ).select("theme", "word", "weight")


def _compute_theme_mixtures(
    file_names: DataFrame, files: _Factor, word_factor: _Factor
) -> DataFrame:
    weights = [F.col(theme) * word_factor.total(theme) for theme in files.themes]
    shares = F.array(
        *[
            F.coalesce(F.try_divide(weight, sum(weights)), F.lit(1 / len(weights)))
            for weight in weights
        ]
    )
    all_files = file_names.join(files.table.df, "source_file", "left")
    return all_files.select("source_file", F.posexplode(shares).alias("theme", "share"))
