"""Predict the feed of an unrouted file with a classifier trained on routed files.

Feeds differ in layout rather than content, so the features are the format masks of all lines
(``"D"|"ann"|"1740787200"`` becomes ``"D"|"a"|"9"``), the words of the first line, the masks of the
first and last lines, and the line ending. Naive Bayes fits these features in a single pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from flatdock.functions.sql import literal
from flatdock.functions.tokens import split_lines
from flatdock.operators.columns import with_columns

_NUM_FEATURES = 1 << 13
_SMOOTHING = 0.01

_REST_OF_VALUE_PATTERN = r'[^|,;\t"\r\n]*+'
# Applied in order, these mask each value as "a" for text and "9" or "9.9" for a number.
# Uppercase tags, such as H and TRL, are preserved.
_MASKING_RULES = (
    (rf'[^|,;\t"\r\n0-9A-Z#.+-]{_REST_OF_VALUE_PATTERN}', "a"),
    (r"[0-9+-]++", "9"),
    (rf"(?<![9A-Z#.])[9A-Z#.]++a|9[A-Z]{_REST_OF_VALUE_PATTERN}", "a"),
)
_FIRST_LINE_PATTERN = literal(r"[^\r\n]*")
_LINE_END_PATTERN = literal(r"\r\n|\r|\n")


def train_router(files: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``feed_id`` from ``file_text``. ``files`` must not be empty.

    Training is deterministic. Save the model with ``model.save(path)``.
    """
    indexer = StringIndexer(
        inputCol="feed_id", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(files)
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="route", labels=indexer.labelsArray[0]
        ),
    ]
    return Pipeline(stages=stages).fit(_with_features(indexer.transform(files)))


def route_files(files: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted_feed_id`` of each file."""
    predictions = model.transform(_with_features(files))
    return predictions.selectExpr(*files.columns, "bigint(route) AS predicted_feed_id")


def _with_features(files: DataFrame) -> DataFrame:
    text = masked_text = "coalesce(file_text, '')"
    for pattern, replacement in _MASKING_RULES:
        masked_text = (
            f"regexp_replace({masked_text}, {literal(pattern)}, '{replacement}')"
        )
    header_words = (
        f"split(regexp_extract({text}, {_FIRST_LINE_PATTERN}, 0), '[^A-Za-z_]+')"
    )
    features = f"""concat(
        array_distinct(_outlines),
        transform({header_words}, _word -> 'word ' || _word),
        array(
            concat_ws(' ', 'first', get(_outlines, 0)),
            concat_ws(' ', 'last', try_element_at(_outlines, -1)),
            'end ' || regexp_extract({text}, {_LINE_END_PATTERN}, 0)))"""
    masked = with_columns(files, _outline=masked_text)
    return with_columns(
        with_columns(masked, _outlines=split_lines("_outline")), traits=features
    )
