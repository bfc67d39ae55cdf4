"""Entity resolution trained on labelled pairs: predict whether two contacts in an account are the same person."""

import unicodedata

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    translate,
)

from pagelift.functions.contacts import normalize_email, normalize_phone
from pagelift.models import classifier
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.sightings import get_current_versions
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder

HOLDOUT_MODULUS = 5
_REG_PARAM = 0.003

# Maps accented Latin letters, such as "LATIN SMALL LETTER O WITH STROKE", to the base letter in their Unicode name.
_UNACCENTED_LETTERS = {
    letter: words[3].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if len(words := unicodedata.name(letter).split()) > 4
    and words[1] == "SMALL"
    and len(words[3]) == 1
}


def _edit_similarity_sql(field: str) -> str:
    """Build SQL for Levenshtein similarity, from 0 to 1 (equal) in steps of 0.1; 0 if either value is null."""
    distance = f"levenshtein(a.{field}, b.{field})"
    return f"coalesce(floor(10 - 10 * {distance} / greatest(length(a.{field}), length(b.{field}))) / 10, 0)"


# Every feature is symmetric in a and b, so swapping the two sides cannot change a score.
_FEATURES = {
    "name_likeness": _edit_similarity_sql("name"),
    "mailbox_likeness": _edit_similarity_sql("mailbox"),
    "near_name": f"int({_edit_similarity_sql('name')} >= 0.8)",
    **{
        f"same_{field}": f"int(a.{field} = b.{field} IS TRUE)"
        for field in ("name", "email", "phone", "address")
    },
    **{
        f"other_{field}": f"int(a.{field} <> b.{field} IS TRUE)"
        for field in ("name", "email", "phone", "address")
    },
}


def learn_contact_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on labelled pairs, save the ``model`` and return a ``score`` for each unlabelled or held-out pair.

    Every fifth ``pair_id`` is held out so that the model can be evaluated on the result.
    """
    pairs_df = read_table(spark, data_dir, "contact_pairs")
    features_df = checkpoint(
        build_pair_features(pairs_df, read_table(spark, data_dir, "landed_records"))
    )
    is_training = F.expr(
        f"same_person IS NOT NULL AND pair_id % {HOLDOUT_MODULUS} <> 0"
    )
    model = train_contact_match(features_df.where(is_training))
    model = classifier.save_model(
        spark, model, f"{output_folder(spark, out_dir)}/model"
    )
    return score_pairs(model, features_df.where(~is_training)).select(
        "pair_id", "same_person", "score"
    )


def build_pair_features(pairs_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Add feature columns, keeping only pairs whose ``left_id`` and ``right_id`` both have a current version."""
    contact_fields = {key: key for key in ("name", "email", "phone", "address")}
    contacts_df = get_current_versions(
        landed_df.where("entity = 'contacts'"), **contact_fields
    )
    email = normalize_email(col("email"))
    profile = struct(
        _normalize_and_sort_words(col("name"), r"\p{L}+").alias("name"),
        email.alias("email"),
        _normalize_and_sort_words(substring_index(email, "@", 1), r"\p{L}+").alias(
            "mailbox"
        ),
        normalize_phone(col("phone")).alias("phone"),
        _normalize_and_sort_words(col("address"), r"[\p{L}\d]+").alias("address"),
    )
    profiles = Lookup.of(
        contacts_df.select("account_id", "record_id", profile.alias("profile"))
    )
    joined_df = pairs_df
    for id_col, alias in (("left_id", "a"), ("right_id", "b")):
        side_profiles = profiles.select(
            "account_id", f"record_id AS {id_col}", f"profile AS {alias}"
        )
        joined_df = attach(joined_df, side_profiles, ["account_id", id_col])
    return joined_df.selectExpr(
        *pairs_df.columns,
        *(f"double({expr}) AS {name}" for name, expr in _FEATURES.items()),
    )


def train_contact_match(features_df: DataFrame) -> PipelineModel:
    """Train a ``same_person`` classifier on the output of :func:`build_pair_features`."""
    encoder = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return classifier.train(
        features_df.withColumnRenamed("same_person", "label"),
        list(_FEATURES),
        encoder,
        _REG_PARAM,
    )


def score_pairs(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the match probability as ``score`` to the output of :func:`build_pair_features`, and drop the features."""
    return classifier.predict(model, features_df, "score").drop(*_FEATURES)


def _normalize_and_sort_words(text: Column, word_pattern: str) -> Column:
    """Lowercase, strip accents and sort the words, so that "Doe, Zoë" matches "zoe doe"; null if there are no words."""
    normalized = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return nullif(
        array_join(
            sort_array(regexp_extract_all(normalized, lit(word_pattern), 0)), " "
        ),
        lit(""),
    )
