"""Extraction and encoding of text, numeric and categorical features.

MLlib's vectorizer and indexer collect the vocabulary in a single process and cap its size. Here the vocabulary is a
DataFrame of any size that is joined to the input. Ties are broken by name to keep feature indices deterministic.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    inline_outer,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.functions.codes import map_lookup
from tablewright.functions.text import remove_stop_words, term_counts, tokenize
from tablewright.learning.vectors import sparse_vector
from tablewright.operators.joins import measured_join
from tablewright.operators.ordering import add_row_number
from tablewright.sources.scratch import checkpoint

TERM_PREFIX = "term:"


def tf_idf(df: DataFrame, id_column: str, text_column: str, min_df: int) -> DataFrame:
    """Compute ``tf``, ``df`` and TF-IDF ``weight`` per document and term, for terms in at least ``min_df`` documents."""
    counts_df = checkpoint(
        df.select(id_column, _extract_term_counts(text_column).alias("terms"))
    )
    terms_df = counts_df.select(id_column, inline("terms"))
    vocab_df = (
        terms_df.groupBy("term").agg(count("*").alias("df")).filter(col("df") >= min_df)
    )
    weight = col("tf") * _inverse_document_frequency(counts_df.count())
    return measured_join(terms_df, vocab_df, ["term"]).select(
        id_column, "term", "tf", "df", weight.alias("weight")
    )


def encode_categories(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the category index (by descending frequency) and one-hot position for each id and column.

    One-hot encoding drops the least frequent category, so ``hot_position`` is null for that category and for nulls.
    """
    long_df = checkpoint(df.select(id_column, *columns)).unpivot(
        id_column, list(columns), "column_name", "category"
    )
    counts_df = (
        long_df.dropna(subset=["category"]).groupBy("column_name", "category").count()
    )
    ranked_df = add_row_number(
        counts_df, [desc("count"), "category"], by=["column_name"]
    )
    cardinalities = dict(ranked_df.groupBy("column_name").count().collect())
    size = map_lookup(
        "column_name",
        {name: max(cardinalities.get(name, 0) - 1, 0) for name in columns},
    )
    index = (col("position") - 1).cast("int")
    return measured_join(
        long_df, ranked_df.drop("count"), ["column_name", "category"], "left"
    ).select(
        id_column,
        "column_name",
        "category",
        index.alias("category_index"),
        size.alias("vector_size"),
        when(index < size, index).alias("hot_position"),
    )


class FeatureExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stateless transformer that replaces the input columns with ``entries``, an array of ``(feature, block, amount)``.

    The blocks are, in order: ``term:T`` with the count of each token, excluding stop words; each numeric value under
    its column name; and ``column:V`` with value 1 for each non-null category.
    """

    textCol = Param(
        Params._dummy(), "textCol", "column of free text", TypeConverters.toString
    )
    numberCols = Param(
        Params._dummy(), "numberCols", "numeric columns", TypeConverters.toListString
    )
    categoryCols = Param(
        Params._dummy(),
        "categoryCols",
        "categorical columns",
        TypeConverters.toListString,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(textCol="text", numberCols=[], categoryCols=[])._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text_column, numeric_columns, category_columns = map(
            self.getOrDefault, (self.textCol, self.numberCols, self.categoryCols)
        )

        def make_entry(feature: Column, block: int, amount: Column) -> Column:
            return struct(feature, lit(block), amount).cast(
                "struct<feature: string, block: int, amount: double>"
            )

        terms = transform(
            _extract_term_counts(text_column),
            lambda x: make_entry(concat(lit(TERM_PREFIX), x["term"]), 0, x["tf"]),
        )
        fields = [(lit(name), col(name)) for name in numeric_columns]
        fields += [(concat(lit(f"{name}:"), name), lit(1)) for name in category_columns]
        field_entries = array(
            *(
                make_entry(feature, block, amount)
                for block, (feature, amount) in enumerate(fields, 1)
            )
        )
        entries = (
            concat(terms, F.filter(field_entries, lambda x: x["feature"].isNotNull()))
            if fields
            else terms
        )
        return dataset.withColumn("entries", entries).drop(
            text_column, *numeric_columns, *category_columns
        )


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each feature's vector position and scale factor from ``entries``.

    Terms in fewer than ``minDF`` rows are dropped, and the rest are scaled by inverse document frequency. The least
    frequent value of each categorical column is dropped. Each block is ordered by descending frequency.
    """

    minDF = Param(
        Params._dummy(),
        "minDF",
        "fewest rows that must hold a term",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(minDF=1)._set(**params)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        counts_df = (
            dataset.select(inline("entries"))
            .groupBy("block", "feature")
            .agg(count("*").alias("df"))
        )
        frequent_df = counts_df.filter(~_is_rare_term(self.getOrDefault(self.minDF)))
        ranked_df = add_row_number(
            frequent_df, ["block", desc("df"), "feature"], name="rank"
        )
        is_category = ((col("block") > 0) & col("feature").contains(":")).alias(
            "is_category"
        )
        blocks = (
            ranked_df.groupBy("block", is_category)
            .agg(F.max("rank").alias("last"))
            .collect()
        )
        max_ranks = {row.block: row.last for row in blocks}
        dropped_ranks = [row.last for row in blocks if row.is_category]

        rank, n_rows = col("rank"), dataset.count()
        lookup_df = ranked_df.filter(~rank.isin(dropped_ranks)).select(
            "feature",
            "block",
            "df",
            (rank - 1 - sum((rank > dropped).cast("int") for dropped in dropped_ranks))
            .cast("int")
            .alias("position"),
            when(col("block") == 0, _inverse_document_frequency(n_rows))
            .otherwise(1.0)
            .alias("scale"),
        )
        n_terms = max_ranks.get(0, 0)
        n_non_terms = max(max_ranks.values(), default=0) - n_terms - len(dropped_ranks)
        return FeatureEncoderModel(
            lookup_df, numTerms=n_terms, numOthers=n_non_terms, numRows=n_rows
        )


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces ``entries`` with the sparse vector ``features``. The other columns must uniquely identify each row.

    ``table`` maps each feature to its ``position`` and ``scale``. Features missing from it are ignored.
    """

    numTerms = Param(
        Params._dummy(), "numTerms", "size of the vocabulary", TypeConverters.toInt
    )
    numOthers = Param(
        Params._dummy(),
        "numOthers",
        "number and category features",
        TypeConverters.toInt,
    )
    numRows = Param(
        Params._dummy(),
        "numRows",
        "rows that the model was learned from",
        TypeConverters.toInt,
    )

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__()
        self.table = table
        self._set(**params)

    def vocabulary_size(self) -> int:
        """Return the number of term features."""
        return self.getOrDefault(self.numTerms)

    def vector_size(self) -> int:
        """Return the vector length, which is at least 1 because MLlib rejects zero-length vectors."""
        return max(self.vocabulary_size() + self.getOrDefault(self.numOthers), 1)

    def fitted_rows(self) -> int:
        """Return the number of training rows."""
        return self.getOrDefault(self.numRows)

    def with_min_df(self, min_df: int) -> "FeatureEncoderModel":
        """Return the model for a higher ``minDF`` without refitting. Its vocabulary is a prefix of this model's."""
        n_dropped = self.table.filter(_is_rare_term(min_df)).count()
        position = col("position") - when(col("block") > 0, n_dropped).otherwise(0)
        pruned_model = self.copy({self.numTerms: self.vocabulary_size() - n_dropped})
        pruned_model.table = self.table.filter(~_is_rare_term(min_df)).withColumn(
            "position", position
        )
        return pruned_model

    def explode(self, dataset: DataFrame) -> DataFrame:
        """Return the nonzero vector entries in long format: ``feature``, ``position`` and ``feature_value``."""
        return self._look_up(dataset).filter(col("feature_value") != 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key_columns = [name for name in dataset.columns if name != "entries"]
        entry = when(col("feature_value") != 0, struct("position", "feature_value"))
        grouped_df = (
            self._look_up(dataset)
            .groupBy(*key_columns)
            .agg(sort_array(collect_list(entry)).alias("cells"))
        )
        vector = sparse_vector(
            self.vector_size(), col("cells.position"), col("cells.feature_value")
        )
        return grouped_df.select(*key_columns, vector.alias("features"))

    def _look_up(self, dataset: DataFrame) -> DataFrame:
        key_columns = [name for name in dataset.columns if name != "entries"]
        entries_df = dataset.select(*key_columns, inline_outer("entries")).drop("block")
        joined_df = measured_join(
            entries_df,
            self.table.select("feature", "position", "scale"),
            ["feature"],
            "left",
        )
        return joined_df.select(
            *key_columns,
            "feature",
            "position",
            (col("amount") * col("scale")).alias("feature_value"),
        )

    def write(self) -> DefaultParamsWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EncoderReader(cls)


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model


def _extract_term_counts(text_column: str) -> Column:
    return term_counts(remove_stop_words(tokenize(text_column)))


def _is_rare_term(min_df: int) -> Column:
    return (col("block") == 0) & (col("df") < min_df)


def _inverse_document_frequency(n_documents: int) -> Column:
    return ln((n_documents + 1) / (col("df") + 1))
