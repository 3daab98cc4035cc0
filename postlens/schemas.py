"""Declared schemas of the forum-post datasets.

Every job reads its input with one of these schemas instead of inferring
types, so a scan costs one pass and a mistyped value becomes NULL rather than
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from "name type, name type, ..." text."""
    kinds = {
        "boolean": T.BooleanType(),
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


# Raw submissions as found in the monthly dump files: 39 fields, source order.
SUBMISSIONS = _struct(
    "archived boolean, author string, author_flair_css_class string, author_flair_text string, "
    "created bigint, created_utc string, distinguished string, domain string, downs bigint, "
    "edited boolean, from string, from_id string, from_kind string, gilded bigint, "
    "hide_score boolean, id string, is_self boolean, link_flair_css_class string, "
    "link_flair_text string, media string, name string, num_comments bigint, over_18 boolean, "
    "permalink string, quarantine boolean, retrieved_on bigint, saved boolean, score bigint, "
    "secure_media string, selftext string, stickied boolean, subreddit string, "
    "subreddit_id string, thumbnail string, title string, ups bigint, url string, year int, month int"
)

# Raw comments: 23 fields, source order.
COMMENTS = _struct(
    "archived boolean, author string, author_flair_css_class string, author_flair_text string, "
    "body string, controversiality bigint, created_utc string, distinguished string, downs bigint, "
    "edited string, gilded bigint, id string, link_id string, name string, parent_id string, "
    "retrieved_on bigint, score bigint, score_hidden boolean, subreddit string, "
    "subreddit_id string, ups bigint, year int, month int"
)

# Cleaned posts: the post id carried along, then the 18 cleaned columns.
CLEANED = _struct(
    "id string, created_on bigint, retrieved_on bigint, created_timestamp string, "
    "retrieved_timestamp string, age int, year int, month int, subreddit string, author string, "
    "over_18 boolean, gilded bigint, archived boolean, quarantine boolean, stickied boolean, "
    "num_comments bigint, score bigint, title string, selftext string"
)

# The columns of a cleaned post that must all be present for the row to be kept.
CLEANED_REQUIRED = [f.name for f in CLEANED.fields if f.name != "id"]

# Featurized posts: the post id, then the 20 feature-table columns.
FEATURES = _struct(
    "id string, created_on bigint, age int, year int, month int, day int, hour int, "
    "day_of_week int, subreddit string, author string, post_count bigint, over_18 int, "
    "gilded bigint, archived int, quarantine int, stickied int, num_comments bigint, "
    "score bigint, title_length int, title string, selftext string"
)

FEATURES_REQUIRED = [f.name for f in FEATURES.fields if f.name != "id"]

# Balanced cohorts: the feature table plus the cohort label.
COHORTS = T.StructType(FEATURES.fields + [T.StructField("cohort", T.StringType(), True)])

# Actual against predicted score of held-out posts.
PREDICTIONS = _struct("score bigint, prediction double")

# Raw dump text: one row per line of a dump file.
DUMP_LINES = _struct("file_name string, line_no bigint, line string")

# The 15 model features in the order the model reports them, and the two of
# the small model.
MODEL_FEATURES = [
    "created_on", "age", "year", "month", "day", "hour", "day_of_week", "post_count",
    "over_18", "gilded", "archived", "quarantine", "stickied", "num_comments", "title_length",
]
SMALL_MODEL_FEATURES = ["num_comments", "gilded"]

# Numeric columns of the feature table, in table order.
NUMERIC_FEATURES = [
    "created_on", "age", "year", "month", "day", "hour", "day_of_week", "post_count",
    "over_18", "gilded", "archived", "quarantine", "stickied", "num_comments", "score",
    "title_length",
]
