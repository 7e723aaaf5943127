"""Declared schemas of the five export tables.

Column order is the export's own (the positional selections in
``operators.relational.select_by_position`` rely on it).  Dates stay text:
the export writes ISO-8601 text and several jobs must see the raw value,
junk included.  Integers are 64-bit so that sums hold at any size.
"""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, B = LongType(), StringType(), BooleanType()

POSTS = _schema(
    ("Id", L), ("PostTypeId", L), ("AcceptedAnswerId", L), ("CreationDate", S),
    ("Score", L), ("ViewCount", L), ("Body", S), ("OwnerUserId", L),
    ("LastEditorUserId", L), ("LastEditDate", S), ("LastActivityDate", S),
    ("Title", S), ("Tags", S), ("AnswerCount", L), ("CommentCount", L),
    ("FavoriteCount", L), ("ContentLicense", S), ("ParentId", L),
    ("OwnerDisplayName", S), ("ClosedDate", S), ("CommunityOwnedDate", S),
    ("LastEditorDisplayName", S),
)

USERS = _schema(
    ("Id", L), ("Reputation", L), ("CreationDate", S), ("DisplayName", S),
    ("LastAccessDate", S), ("WebsiteUrl", S), ("Location", S), ("AboutMe", S),
    ("Views", L), ("UpVotes", L), ("DownVotes", L), ("ProfileImageUrl", S),
    ("AccountId", L),
)

COMMENTS = _schema(
    ("Id", L), ("PostId", L), ("Score", L), ("Text", S), ("CreationDate", S),
    ("UserId", L), ("UserDisplayName", S), ("ContentLicense", S),
)

VOTES = _schema(
    ("Id", L), ("PostId", L), ("VoteTypeId", L), ("CreationDate", S),
    ("UserId", L), ("BountyAmount", L),
)

BADGES = _schema(
    ("Id", L), ("UserId", L), ("Name", S), ("Date", S), ("Class", L),
    ("TagBased", B),
)

TABLES: dict[str, StructType] = {
    "posts": POSTS,
    "users": USERS,
    "comments": COMMENTS,
    "votes": VOTES,
    "badges": BADGES,
}

# Date-valued text columns of each table, in table order.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "posts": ("CreationDate", "LastEditDate", "LastActivityDate", "ClosedDate",
              "CommunityOwnedDate"),
    "users": ("CreationDate", "LastAccessDate"),
    "comments": ("CreationDate",),
    "votes": ("CreationDate",),
    "badges": ("Date",),
}
