"""Tests comparing SCD Type 2 writes and lookups with row-by-row reference implementations."""

import random
from datetime import date, datetime, time, timedelta

import pytest

from tests.support import (
    assert_rows,
    make_literal_df,
    moment,
    collect_sorted_rows,
    written_plans,
)
from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.overlaps import resolve_overlaps
from tillstar.operators.scd2 import load_changes, snapshot_changes
from tillstar.operators.versions import lookup_as_of
from tillstar.quality.star import audit_history
from tillstar.sources.table import Table

STATE_SCHEMA = "id bigint, name string, kind string"
HISTORY_SCHEMA = f"{STATE_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz"


def random_state(rng: random.Random, key: int) -> tuple:
    return key, rng.choice(["a", "a", "a", None]), rng.choice([*"xxxxxxyz", "", None])


def random_history(rng: random.Random) -> list[tuple]:
    """Generate a skewed history where key 0 has a third of the versions, many open at once."""
    keys = [0] * 20 + rng.choices(range(1, 20), k=40)
    valid_to_choices = [None, moment(9)]
    return [
        (
            *random_state(rng, key),
            moment(1) + timedelta(hours=n),
            rng.choice(valid_to_choices),
        )
        for n, key in enumerate(keys)
    ]


def reference_scd2_merge(
    history: list[tuple], batch: list[tuple], load_ts: datetime, expiry_scope: str
) -> list:
    batch_keys = {row[0] for row in batch}
    batch_kinds = {row[2] for row in batch} - {None}

    def should_expire(state: tuple) -> bool:
        in_scope = expiry_scope == "all" or (
            expiry_scope == "kind" and state[2] in batch_kinds
        )
        return state not in batch and (state[0] in batch_keys or in_scope)

    current_states = [row[:3] for row in history if row[4] is None]
    updated_history = [
        (*row[:4], load_ts) if row[4] is None and should_expire(row[:3]) else row
        for row in history
    ]
    return updated_history + [
        (*row, load_ts, None) for row in batch if row not in current_states
    ]


@pytest.mark.parametrize("scope", [None, "kind"])
def test_snapshot_merge_expires_missing_keys_and_is_idempotent(spark, any_size, scope):
    rng = random.Random(1)
    history = random_history(rng)
    batch = [random_state(rng, key) for key in range(0, 25, 4)]
    merged_df = make_literal_df(spark, history, HISTORY_SCHEMA)
    for load_ts in (moment(10), moment(11)):
        snapshot_df = make_literal_df(spark, batch, STATE_SCHEMA)
        merged_df = snapshot_changes(
            snapshot_df, "id", timestamp_ntz_literal(load_ts), scope
        ).merged_into(merged_df)
        assert_rows(
            merged_df, reference_scd2_merge(history, batch, moment(10), scope or "all")
        )


@pytest.mark.parametrize("scope", [None, "kind"])
def test_single_pass_multi_load_merge_matches_sequential_merges(
    spark, tmp_path, any_size, scope
):
    rng = random.Random(2)
    history = expected = random_history(rng)
    updates = []
    for load_ts in map(moment, range(10, 31)):
        keys = rng.sample(range(24), rng.randint(1, 14))
        batch = [random_state(rng, key) for key in keys]
        updates += [(*state, load_ts) for state in batch]
        expected = reference_scd2_merge(expected, batch, load_ts, scope or "none")
    updates_df = make_literal_df(
        spark, updates, f"{STATE_SCHEMA}, valid_from timestamp_ntz"
    )
    changes = load_changes(updates_df, "id", scope)
    table = Table(spark, str(tmp_path), HISTORY_SCHEMA, "kind")
    table.overwrite(make_literal_df(spark, history, HISTORY_SCHEMA))
    assert_rows(changes.merged_into(table.read()), expected)
    changes.write_to(table)
    assert_rows(table.read(), expected)


def test_single_load_is_staged_once(spark, any_size):
    rng = random.Random(3)
    history = random_history(rng)
    batch = [random_state(rng, key) for key in range(0, 25, 2)]
    updates = [(*state, moment(10)) for state in batch]
    updates_df = make_literal_df(
        spark, updates, f"{STATE_SCHEMA}, valid_from timestamp_ntz"
    )
    with written_plans() as plans:
        changes = load_changes(updates_df, "id", "kind")
    assert sum("name#" in plan for plan in plans) == 1
    merged_df = changes.merged_into(make_literal_df(spark, history, HISTORY_SCHEMA))
    assert_rows(merged_df, reference_scd2_merge(history, batch, moment(10), "kind"))


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    history = [(key, "a", kind, moment(1), None) for key, kind in enumerate("xyz")]
    table = Table(spark, str(tmp_path), HISTORY_SCHEMA, "kind")
    table.overwrite(make_literal_df(spark, history, HISTORY_SCHEMA))
    unchanged_files = table.read(["z"]).inputFiles()
    batch = [(0, "a", "y"), (2, "a", "z")]
    snapshot_df = make_literal_df(spark, batch, STATE_SCHEMA)
    snapshot_changes(
        snapshot_df, "id", timestamp_ntz_literal(moment(2)), "kind"
    ).write_to(table)
    assert_rows(table.read(), reference_scd2_merge(history, batch, moment(2), "kind"))
    assert set(unchanged_files) < set(table.read().inputFiles())


def test_history_passes_audit_after_resolving_overlaps(spark):
    history_df = make_literal_df(
        spark, random_history(random.Random(4)), HISTORY_SCHEMA
    )
    assert not audit_history(history_df, "id").isEmpty()
    assert audit_history(resolve_overlaps(history_df, "id"), "id").isEmpty()


def test_outer_version_resumes_after_nested_versions_expire(spark):
    def make_versions(*intervals: tuple) -> list[tuple]:
        return [
            (key, name, "", moment(start), end and moment(end))
            for key, name, start, end in intervals
        ]

    nested = [
        (1, "outer", 1, 9),
        (1, "middle", 2, 7),
        (1, "inner", 3, 4),
        (1, "never", 5, 5),
    ]
    interrupted = [
        (505289, "old", 1, 2),
        (505289, "current", 2, None),
        (505289, "short", 23, 25),
    ]
    assert_rows(
        resolve_overlaps(
            make_literal_df(
                spark, make_versions(*nested, *interrupted), HISTORY_SCHEMA
            ),
            "id",
        ),
        make_versions(
            (1, "outer", 1, 2),
            (1, "middle", 2, 3),
            (1, "inner", 3, 4),
            (1, "middle", 4, 7),
            (1, "outer", 7, 9),
            (505289, "old", 1, 2),
            (505289, "current", 2, 23),
            (505289, "short", 23, 25),
            (505289, "current", 25, None),
        ),
    )


def test_resolve_overlaps_preserves_point_in_time_attributes(spark, any_size):
    rng = random.Random(5)
    hours = [moment(1) + timedelta(hours=n) for n in range(400)]
    starts = {(key, rng.randrange(2, 300)) for key in [0] * 100 + [*range(20)] * 5}
    history = [
        (
            key,
            str(start),
            "",
            hours[start],
            hours[start + rng.randint(-2, 60)] if start % 9 else None,
        )
        for key, start in sorted(starts)
    ]
    resolved = collect_sorted_rows(
        resolve_overlaps(make_literal_df(spark, history, HISTORY_SCHEMA), "id")
    )
    for as_of in hours:
        before, after = (
            [row[:2] for row in rows if row[3] <= as_of < (row[4] or as_of.max)]
            for rows in (history, resolved)
        )
        assert after == list(dict(before).items())


def test_lookup_as_of_returns_latest_effective_version(spark, any_size):
    rng = random.Random(3)

    def random_timestamp(start: datetime, max_days: int) -> datetime:
        return start + timedelta(
            rng.randrange(-1, max_days), hours=rng.choice([0, 0, 5, 9])
        )

    keys = [0] * 125 + rng.choices(range(30), k=125)
    starts = {(key, random_timestamp(moment(1), 150)) for key in keys}
    history = [
        (
            key,
            str(start),
            "",
            start,
            random_timestamp(start, 20) if rng.random() < 0.9 else None,
        )
        for key, start in sorted(starts)
    ]
    days = [
        None,
        date(1, 1, 1),
        *(date(2020, 6, 25) + timedelta(n) for n in range(200)),
    ]
    lookups = [(key, day) for key in [None, *range(31)] for day in days]

    def get_effective_version(key: int | None, day: date | None) -> tuple:
        as_of = datetime.combine(day or date.min, time.min)
        matches = [
            (r[3], r[1])
            for r in history
            if r[0] == key and r[3] <= as_of < (r[4] or as_of.max)
        ]
        return max(matches, default=(None, None))

    facts_df = make_literal_df(spark, lookups, "id bigint, sold date")
    joined_df = lookup_as_of(
        facts_df,
        make_literal_df(spark, history, HISTORY_SCHEMA),
        "id",
        "sold",
        ["name"],
    )
    assert_rows(
        joined_df, [(*lookup, *get_effective_version(*lookup)) for lookup in lookups]
    )
