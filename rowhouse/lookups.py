"""Lookup tables that map type ids to labels, published with every dataset."""

from __future__ import annotations

import json

from rowhouse.functions.sql import quote
from rowhouse.schemas import INTEGER, REQUIRED, STRING, Field, TableSchema

# The source site's ids and labels for post, history event and vote types. Ids are not contiguous.
LOOKUPS = {
    "PostType": {
        1: "Question",
        2: "Answer",
        3: "Wiki",
        4: "TagWikiExcerpt",
        5: "TagWiki",
        6: "ModeratorNomination",
        7: "WikiPlaceholder",
        8: "PrivilegeWiki",
    },
    "PostHistoryType": {
        1: "Initial Title",
        2: "Initial Body",
        3: "Initial Tags",
        4: "Edit Title",
        5: "Edit Body",
        6: "Edit Tags",
        7: "Rollback Title",
        8: "Rollback Body",
        9: "Rollback Tags",
        10: "Post Closed",
        11: "Post Reopened",
        12: "Post Deleted",
        13: "Post Undeleted",
        14: "Post Locked",
        15: "Post Unlocked",
        16: "Community Owned",
        17: "Post Migrated",
        18: "Question Merged",
        19: "Question Protected",
        20: "Question Unprotected",
        22: "Question Unmerged",
        24: "Suggested Edit Applied",
        25: "Post Tweeted",
        31: "Discussion moved to chat",
        33: "Post Notice Added",
        34: "Post Notice Removed",
        35: "Post Migrated Away",
        36: "Post Migrated Here",
        37: "Post Merge Source",
        38: "Post Merge Destination",
        50: "CommunityBump",
    },
    "VoteType": {
        1: "AcceptedByOriginator",
        2: "UpMod",
        3: "DownMod",
        4: "Offensive",
        5: "Favorite",
        6: "Close",
        7: "Reopen",
        8: "BountyStart",
        9: "BountyClose",
        10: "Deletion",
        11: "Undeletion",
        12: "Spam",
        15: "ModeratorReview",
        16: "ApproveEditSuggestion",
    },
}
LOOKUP_TABLES = tuple(LOOKUPS)

QUESTION, ANSWER = 1, 2
UP_VOTE, DOWN_VOTE, BOUNTY_START = 2, 3, 8

# History types that store the full value of a post field: initial text, edit and rollback.
FIELD_HISTORY_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}
CONTENT_HISTORY_TYPES = tuple(range(1, 10))
EDIT_HISTORY_TYPES = tuple(range(4, 10))

# History types that set and clear each post status.
STATUS_HISTORY_TYPES = {
    "closed": (10, 11),
    "deleted": (12, 13),
    "locked": (14, 15),
    "protected": (19, 20),
}

UNKNOWN = "Unknown"


def lookup_schema(lookup: str) -> TableSchema:
    return TableSchema(
        lookup, (Field("Id", INTEGER, REQUIRED), Field("Type", STRING, REQUIRED))
    )


def lookup_jsonl(lookup: str) -> bytes:
    """Serialize the lookup table in the JSON Lines release format, where every value is a string."""
    records = (
        {"Id": str(type_id), "Type": label}
        for type_id, label in LOOKUPS[lookup].items()
    )
    return "".join(
        json.dumps(record, separators=(",", ":")) + "\n" for record in records
    ).encode()


def label_expr(lookup: str, type_id: str) -> str:
    """Build SQL that maps ``type_id`` to its label; null and unlisted ids map to ``Unknown``."""
    cases = " ".join(
        f"WHEN {key} THEN {quote(label)}" for key, label in LOOKUPS[lookup].items()
    )
    return f"CASE {type_id} {cases} ELSE {quote(UNKNOWN)} END"
