"""Helpers for writing small test dumps. All names and text are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forumlake.sources.schemas import DUMP_TABLES, SOURCES

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the source's declared schema, filling missing columns with nulls."""
    columns = SOURCES[name].columns
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def source_path(dump_dir: str | Path, name: str) -> Path:
    return Path(dump_dir) / (
        f"raw_{name}.parquet" if name in DUMP_TABLES else f"{name}.parquet"
    )


def write_table(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_dump(dump_dir: Path, **tables: Sequence[dict] | None) -> str:
    """Write a dump and return its path. Unspecified tables are written empty; tables passed as None are skipped."""
    for name in SOURCES:
        if (rows := tables.get(name, [])) is not None:
            write_table(source_path(dump_dir, name), arrow_table(name, rows))
    return str(dump_dir)


def data_file_mtimes(table_dir: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a local table directory, keyed by relative path."""
    root = Path(table_dir.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, malformed and boundary values, duplicates, ties, and hot keys (a third of rows)."""
    return _EdgeCaseDumpGenerator(seed).tables()


class _EdgeCaseDumpGenerator:
    # Year boundaries, a leap day, the DST gap and overlap, and the default reporting dates.
    ANCHORS = [
        datetime(2008, 1, 1),
        datetime(2008, 2, 29, 23, 45),
        datetime(2008, 12, 31, 23, 59, 59),
        datetime(2009, 3, 8, 2, 30),
        datetime(2010, 11, 7, 1, 30),
        datetime(2011, 1, 1),
        datetime(2011, 7, 1),
        datetime(2011, 12, 25),
        datetime(2011, 12, 31, 23, 59, 59),
    ]
    MINUTES = [
        0,
        0,
        0,
        30,
        60,
        90,
        1440,
        2880,
        7 * 1440,
        8 * 1440,
        30 * 1440,
        31 * 1440,
    ]
    MICROS = [0, 0, 0, 0, 1, -1, 1_000_000]
    TYPE_CODES = (
        ["1"] * 12
        + ["2"] * 14
        + [" 1 ", "01", "+1", "\t2\n", "3", "8", "9", "", "x", "1.0", "\x011", None]
    )
    TAGS = [
        "a",
        "a",
        "a",
        "b",
        "b",
        "c",
        "c++",
        "c#",
        ".net",
        "A",
        " a",
        "é",
        "é",
        "￮",
        "😀",
    ]
    PLACES = ["Oslo", "Oslo", "oslo", "Oslo ", "Lima", "", "unknown", None]
    REPUTATIONS = [
        "1",
        "999",
        "1000",
        " 4999 ",
        "5000",
        "-3",
        "1,204",
        "",
        "9" * 20,
        None,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.user_ids = [-1, *range(1, 40), 2**40]
        self.post_ids = [*range(1, 260), 2**41]

    def tables(self) -> dict[str, list[dict]]:
        hot_question = {
            "post_type_id": "1",
            "creation_date": self.ANCHORS[0],
            "tags": "|a|b|",
        }
        posts = [
            self.post(post_id) | (hot_question if post_id == 1 else {})
            for post_id in self.post_ids
        ]
        self_referencing_answer = {"post_type_id": "2", "parent_id": b"2"}
        posts[1] |= self_referencing_answer
        users = [self.user(user_id) for user_id in self.user_ids]
        return {
            "users": users,
            "posts": posts,
            "comments": self.with_copies(
                [self.comment(comment_id) for comment_id in range(300)]
            ),
            "votes": self.with_copies([self.vote(vote_id) for vote_id in range(500)]),
            "badges": self.with_copies([self.badge() for _ in range(200)]),
            "postlinks": self.with_copies([self.link() for _ in range(200)]),
            "posthistory": self.with_copies(
                [self.event(event_id) for event_id in range(600)]
            ),
            "user_changes": self.changes(
                [self.user(self.pick(None, *range(30, 50))) for _ in range(50)]
            ),
            "post_changes": self.changes(
                [
                    self.post(self.pick(None, *[1] * 10, *range(250, 270)))
                    for _ in range(70)
                ]
            ),
            "recommendation_exposures": self.with_copies(
                [self.exposure(exposure_id, users) for exposure_id in range(90)]
            ),
        }

    def pick(self, *options):
        return self.random.choice(options)

    def or_null(self, value):
        return None if self.random.random() < 0.08 else value

    def key(self, ids: list[int]) -> int | None:
        return self.or_null(
            1 if self.random.random() < 1 / 3 else self.pick(*ids, 777, 778)
        )

    def time(self) -> datetime | None:
        offset = timedelta(
            minutes=self.pick(*self.MINUTES), microseconds=self.pick(*self.MICROS)
        )
        return self.or_null(self.pick(*self.ANCHORS) + offset)

    def tags(self) -> str | None:
        joined_tags = "|".join(
            self.random.choices(self.TAGS, k=self.pick(0, 1, 2, 2, 3, 3, 4, 5, 20))
        )
        return self.or_null(
            self.pick(f"|{joined_tags}|", f"|{joined_tags}|", joined_tags)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def user(self, user_id: int | None) -> dict:
        return {
            "id": user_id,
            "reputation": self.pick(*self.REPUTATIONS),
            "creation_date": self.time(),
            "display_name": self.or_null(f"user {user_id}"),
            "about_me": self.pick(None, b"", "<p>héllo</p>".encode()),
            "user_location": self.pick(*self.PLACES),
        }

    def post(self, post_id: int | None) -> dict:
        parent_id = self.key(self.post_ids[:60])
        return {
            "id": post_id,
            "post_type_id": self.pick(*self.TYPE_CODES),
            "parent_id": (
                self.pick(*[f"{parent_id}"] * 8, f" 0{parent_id} ", "", "n/a").encode()
                if parent_id
                else None
            ),
            "accepted_answer_id": self.or_null(self.pick(*self.post_ids)),
            "creation_date": self.time(),
            "closed_date": self.pick(None, None, None, self.time()),
            "owner_user_id": self.key(self.user_ids),
            "score": self.pick(None, -20, -1, 0, 0, 1, 1, 7, 2**31 - 1),
            "view_count": self.pick(None, 0, 5, 100, 100, 50_000, 2**31 - 1),
            "answer_count": self.pick(None, 0, 1, 2, 2**15 - 1),
            "comment_count": self.pick(None, 0, 1, 3),
            "title": self.pick(None, "", "Why?", "How to\tquote 'this'\n"),
            "body": self.pick(
                None, "", "<p>text</p>", "<pre><code>x</code></pre>" * 2000
            ),
            "tags": self.tags(),
        }

    def detail(self, record_id: int) -> dict:
        foreign_keys = {
            "post_id": self.key(self.post_ids[:90]),
            "user_id": self.key(self.user_ids[:25]),
        }
        return {"id": record_id, "creation_date": self.time()} | foreign_keys

    def comment(self, comment_id: int) -> dict:
        return self.detail(comment_id) | {
            "score": self.pick(None, 0, 2, 2**15 - 1),
            "comment_text": self.pick(None, "+1"),
        }

    def vote(self, vote_id: int) -> dict:
        return self.detail(vote_id) | {
            "vote_type_id": self.pick(None, 1, 2, 2, 2, 2, 3, 5)
        }

    def badge(self) -> dict:
        return {
            "id": self.or_null(self.random.randrange(150)),
            "user_id": self.key(self.user_ids),
            "badge_name": self.pick(None, "Student", "student", "Teacher"),
            "award_date": self.time(),
        }

    def link(self) -> dict:
        return {
            "id": self.or_null(self.random.randrange(150)),
            "creation_date": self.time(),
            "post_id": self.or_null(self.random.randrange(1, 150)),
            "related_post_id": self.key(self.post_ids[:150]),
            "link_type_id": self.pick(None, 1, 3, 3, 3),
        }

    def event(self, event_id: int) -> dict:
        row = self.detail(event_id)
        if created_at := row["creation_date"]:
            row["creation_date"] = (created_at - datetime(1970, 1, 1)) // timedelta(
                microseconds=1
            ) * 1000 + self.pick(0, -1)
        return row | {
            "post_history_type_id": self.pick(
                None, *range(1, 12), 6, 6, 10, 10, 11, 99
            ),
            "revision_guid": self.or_null(f"guid-{event_id}".encode()),
            "revision_text": self.tags(),
        }

    def exposure(self, exposure_id: int, users: list[dict]) -> dict:
        user = self.pick(*users)
        return {
            "exposure_id": exposure_id,
            "user_id": self.or_null(user["id"]),
            "shown_at": (user["creation_date"] or self.ANCHORS[0])
            + timedelta(days=self.pick(-1, 0, 0, 0, 7, 7, 7, 8)),
            "is_control": self.pick(True, False, False),
            "post_type": self.pick(None, "Question", "Answer", "answer"),
        }

    def changes(self, rows: list[dict]) -> list[dict]:
        def build_change_metadata(change_id: int) -> dict:
            changed_at = datetime(2012, 1, 1) + timedelta(
                hours=self.random.randrange(6)
            )
            return {
                "change_id": change_id,
                "batch_date": date(2012, 1, 2 + change_id // 25),
                "changed_at": changed_at,
            }

        return self.with_copies(
            [
                build_change_metadata(change_id) | row
                for change_id, row in enumerate(rows)
            ]
        )
