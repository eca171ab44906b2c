"""Table schema definitions and the JSON format for user-supplied schemas."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from rowhouse.functions.sql import identifier

INTEGER = "INTEGER"
BOOLEAN = "BOOLEAN"
DATETIME = "DATETIME"
STRING = "STRING"

REQUIRED = "REQUIRED"
NULLABLE = "NULLABLE"

SPARK_TYPES = {
    INTEGER: "bigint",
    BOOLEAN: "boolean",
    DATETIME: "timestamp_ntz",
    STRING: "string",
}


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``RevisionGUID`` to ``revision_guid``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


@dataclass(frozen=True)
class Field:
    """A record attribute and the column it maps to."""

    name: str
    type: str
    mode: str = NULLABLE

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: type {self.type!r} is not one of {list(SPARK_TYPES)}"
            )
        if self.mode not in (REQUIRED, NULLABLE):
            raise ValueError(
                f"{self.name}: mode {self.mode!r} is not {REQUIRED} or {NULLABLE}"
            )


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its fields, in column order."""

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not self.fields or len(set(self.names)) < len(self.fields):
            raise ValueError(
                f"{self.name} needs one or more fields, all with different names"
            )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.mode == REQUIRED]

    @property
    def columns(self) -> list[str]:
        """Unique column names. Spark is case-insensitive, so ``id`` after ``Id`` becomes ``id_``."""
        columns: dict[str, str] = {}
        for name in self.names:
            while name.lower() in columns:
                name += "_"
            columns[name.lower()] = name
        return list(columns.values())

    @property
    def ddl(self) -> str:
        """The Spark DDL schema. Parquet does not enforce nullability, so loads check ``required``."""
        types = (SPARK_TYPES[field.type] for field in self.fields)
        return ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in zip(self.columns, types)
        )

    def in_snake_case(self) -> TableSchema:
        fields = tuple(Field(snake_case(f.name), f.type, f.mode) for f in self.fields)
        return TableSchema(snake_case(self.name), fields)

    @classmethod
    def from_json(cls, name: str, text: str) -> TableSchema:
        """Parse a JSON list of ``{"name", "type", "mode"}`` objects; mode defaults to nullable."""
        fields = tuple(
            Field(
                entry["name"],
                entry["type"].upper(),
                entry.get("mode", NULLABLE).upper(),
            )
            for entry in json.loads(text)
        )
        return cls(name, fields)

    def to_json(self) -> str:
        entries = [
            {"name": f.name, "type": f.type, "mode": f.mode} for f in self.fields
        ]
        return json.dumps(entries, indent=2) + "\n"


# Schemas for the eight dump files, with fields in the same order as the published tables.
BADGES = TableSchema(
    "Badges",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("UserId", INTEGER, REQUIRED),
        Field("Name", STRING),
        Field("Date", DATETIME),
        Field("Class", INTEGER),
        Field("TagBased", BOOLEAN),
    ),
)
COMMENTS = TableSchema(
    "Comments",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("PostId", INTEGER, REQUIRED),
        Field("Score", INTEGER, REQUIRED),
        Field("Text", STRING),
        Field("CreationDate", DATETIME),
        Field("UserDisplayName", STRING),
        Field("UserId", INTEGER),
        Field("ContentLicense", STRING),
    ),
)
POST_HISTORY = TableSchema(
    "PostHistory",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("PostHistoryTypeId", INTEGER, REQUIRED),
        Field("PostId", INTEGER, REQUIRED),
        Field("RevisionGUID", STRING),
        Field("CreationDate", DATETIME),
        Field("UserId", INTEGER),
        Field("UserDisplayName", STRING),
        Field("Comment", STRING),
        Field("Text", STRING),
        Field("ContentLicense", STRING),
    ),
)
POST_LINKS = TableSchema(
    "PostLinks",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("CreationDate", DATETIME),
        Field("PostId", INTEGER, REQUIRED),
        Field("RelatedPostId", INTEGER, REQUIRED),
        Field("LinkTypeId", INTEGER),
    ),
)
POSTS = TableSchema(
    "Posts",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("PostTypeId", INTEGER),
        Field("AcceptedAnswerId", INTEGER),
        Field("ParentId", INTEGER),
        Field("CreationDate", DATETIME),
        Field("DeletionDate", DATETIME),
        Field("Score", INTEGER),
        Field("ViewCount", INTEGER),
        Field("Body", STRING),
        Field("OwnerUserId", INTEGER),
        Field("OwnerDisplayName", STRING),
        Field("LastEditorUserId", INTEGER),
        Field("LastEditorDisplayName", STRING),
        Field("LastEditDate", DATETIME),
        Field("LastActivityDate", DATETIME),
        Field("Title", STRING),
        Field("Tags", STRING),
        Field("AnswerCount", INTEGER),
        Field("CommentCount", INTEGER),
        Field("FavoriteCount", INTEGER),
        Field("ClosedDate", DATETIME),
        Field("CommunityOwnedDate", DATETIME),
        Field("ContentLicense", STRING),
    ),
)
TAGS = TableSchema(
    "Tags",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("TagName", STRING),
        Field("Count", INTEGER),
        Field("ExcerptPostId", INTEGER),
        Field("WikiPostId", INTEGER),
    ),
)
USERS = TableSchema(
    "Users",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("Reputation", INTEGER, REQUIRED),
        Field("CreationDate", DATETIME),
        Field("DisplayName", STRING),
        Field("LastAccessDate", DATETIME),
        Field("WebsiteUrl", STRING),
        Field("Location", STRING),
        Field("ProfileImageUrl", STRING),
        Field("AboutMe", STRING),
        Field("Views", INTEGER),
        Field("UpVotes", INTEGER),
        Field("DownVotes", INTEGER),
        Field("Age", INTEGER),
        Field("AccountId", INTEGER),
        Field("EmailHash", STRING),
    ),
)
VOTES = TableSchema(
    "Votes",
    (
        Field("Id", INTEGER, REQUIRED),
        Field("PostId", INTEGER, REQUIRED),
        Field("VoteTypeId", INTEGER),
        Field("UserId", INTEGER),
        Field("CreationDate", DATETIME),
        Field("BountyAmount", INTEGER),
    ),
)

DUMP_SCHEMAS = (BADGES, COMMENTS, POST_HISTORY, POST_LINKS, POSTS, TAGS, USERS, VOTES)
DUMP_TABLES = tuple(schema.name for schema in DUMP_SCHEMAS)
