"""Tests for sign-ups, account updates, constraint audits and quota usage. All accounts and password hashes are fake."""

import logging
import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from hearthmark.operators import form_queue
from hearthmark.plans import accounts, accounts_sql
from tests.samples import START_TIME, make_account_form
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_published_version,
    to_sorted_rows,
    read_input_table,
)


def make_user(user_id: int, username: str | None, email: str | None) -> dict:
    return {
        "user_id": user_id,
        "username": username,
        "email": email,
        "password_hash": f"made-up-{user_id}",
    }


def is_valid(username: str | None, email: str | None) -> bool:
    is_valid_email = (
        email and len(email) <= 120 and re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email)
    )
    return bool(
        username and 2 <= len(username) <= 20 and username.strip(" ") and is_valid_email
    )


def read_form_queue(data_dir: str, *kinds: str) -> list[dict]:
    forms = {
        row["form_id"]: row
        for row in read_input_table(data_dir, "account_forms")
        if row["kind"] in kinds
    }
    return sorted(forms.values(), key=lambda row: (row["submitted_at"], row["form_id"]))


def replay_signups_and_changes(data_dir: str) -> list[tuple]:
    """Replay sign-ups and updates in order, returning each form's outcome, user ID and final account values."""
    users = {
        row["user_id"]: (row["username"], row["email"])
        for row in read_input_table(data_dir, "app_users")
    }
    results = []
    for row in read_form_queue(data_dir, "register", "update"):
        requested, is_new = (row["username"], row["email"]), row["kind"] == "register"
        user_id = max(users, default=0) + 1 if is_new else row["user_id"]
        current = users.get(user_id, (None, None))
        conflicts = [
            requested[i] != current[i]
            and any(existing[i] == requested[i] for existing in users.values())
            for i in (0, 1)
        ]
        violations = [
            not is_new and user_id not in users,
            not is_valid(*requested),
            *conflicts,
        ]
        if any(violations):
            reasons = ["unknown_user", "invalid", "username_taken", "email_taken"]
            results.append((row["form_id"], reasons[violations.index(True)], None))
        else:
            users[user_id] = requested
            results.append(
                (row["form_id"], "created" if is_new else "updated", user_id)
            )
    return [(*result, *users.get(result[2], (None, None))) for result in results]


def replay_signups(data_dir: str) -> list[tuple]:
    """Replay sign-ups in order, as the web app would, and return each form's outcome."""
    usernames, emails = (
        {row[column] for row in read_input_table(data_dir, "app_users")}
        for column in ("username", "email")
    )
    outcomes = []
    for row in read_form_queue(data_dir, "register"):
        username, email = row["username"], row["email"]
        if not is_valid(username, email):
            outcome = "invalid"
        elif username in usernames or email in emails:
            outcome = "username_taken" if username in usernames else "email_taken"
        else:
            outcome = "created"
            usernames.add(username)
            emails.add(email)
        outcomes.append((row["form_id"], outcome))
    return outcomes


def test_registration_is_idempotent_and_writes_users_and_quarantine(
    spark, data_dir, out_dir
):
    expected = replay_signups(data_dir)
    existing_users = read_input_table(data_dir, "app_users")
    for _ in range(2):
        assert_same_rows(accounts.register_accounts(spark, data_dir, out_dir), expected)
    num_created = sum(outcome == "created" for _, outcome in expected)
    users = get_published_version(spark, out_dir).read("app_users").collect()
    assert (
        len({row.user_id for row in users})
        == len(users)
        == len(existing_users) + num_created
    )
    assert set(to_sorted_rows(existing_users)) < set(map(tuple, users))
    assert (
        get_published_version(spark, out_dir).read("quarantine").count()
        == len(expected) - num_created
    )


@pytest.mark.parametrize("shape", ["chain", "tangle"])
def test_resolves_conflicts_across_partitions(spark, tables, many_partitions, shape):
    rng = random.Random(11)
    if shape == "chain":
        forms = [
            make_account_form(n, f"name{n // 2}", f"{(n + 1) // 2}@mail.test")
            for n in range(2001)
        ]
    else:
        usernames = ["wanted", "wanted", "  ", "x", None, "🏡" * 20]
        forms = [
            make_account_form(
                form_id,
                (
                    rng.choice(usernames)
                    if form_id % 3 == 0
                    else f"name{rng.randrange(500)}"
                ),
                f"{rng.randrange(500)}@mail.test",
                submitted_at=START_TIME + timedelta(seconds=rng.randrange(100)),
            )
            for form_id in range(1500)
        ]
    tables.add("account_forms", forms + forms[:50])
    tables.add(
        "app_users",
        [
            make_user(1, "name700", "7@mail.test"),
            make_user(2, "name700", None),
            make_user(3, None, None),
        ],
    )
    assert_same_rows(
        accounts.register_accounts(spark, tables.path), replay_signups(tables.path)
    )


def test_long_conflict_chain_and_hot_username_resolve_in_one_pass(
    spark, tables, caplog
):
    chained_forms = [
        make_account_form(n, f"name{n // 2}", f"{(n + 1) // 2}@mail.test")
        for n in range(100_000)
    ]
    tables.add(
        "account_forms",
        [
            *chained_forms,
            *(
                make_account_form(-n, "wanted", f"w{n}@mail.test")
                for n in range(1, 50_000)
            ),
        ],
    )
    with caplog.at_level(logging.INFO, "hearthmark"):
        outcomes = (
            accounts.register_accounts(spark, tables.add("app_users", []).path)
            .toArrow()
            .to_pydict()
        )
    assert (
        dict(zip(*outcomes.values())) == dict(replay_signups(tables.path))
        and "settled in 1 passes" in caplog.text
    )


def test_signups_and_updates_match_replay_on_generated_data(spark, data_dir):
    assert_same_rows(
        accounts.apply_account_forms(spark, data_dir),
        replay_signups_and_changes(data_dir),
    )


def test_usernames_are_reassigned_among_existing_and_new_accounts_across_runs(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(form_queue, "FIRST_IN_LINE", 25)
    rng = random.Random(3)
    forms = [
        make_account_form(
            form_id,
            (
                rng.choice(["wanted", "wanted", "wanted", "x"])
                if form_id % 3 == 0
                else f"name{rng.randrange(150)}"
            ),
            f"{rng.randrange(400)}@mail.test",
            rng.choice(["register", "update"]),
            user_id=rng.choice([None, 70, 999, *range(1, 26)]),
        )
        for form_id in range(300)
    ]
    tables.add(
        "app_users",
        [
            make_user(
                n, ["wanted", None, f"name{n // 6}"][min(n - 1, 2)], f"{n}@mail.test"
            )
            for n in range(1, 21)
        ],
    )
    for batch in (forms[:200], forms[150:]):
        result = accounts.apply_account_forms(
            spark, tables.add("account_forms", batch).path, out_dir
        )
        assert_same_rows(result, replay_signups_and_changes(tables.path))
    assert min(Counter(row.outcome for row in result.collect()).values()) > 5
    password_hashes = dict(
        get_published_version(spark, out_dir)
        .read("app_users")
        .select("user_id", "password_hash")
        .collect()
    )
    assert password_hashes == {
        n: f"made-up-{n}" if n <= 20 else None
        for n in range(1, len(password_hashes) + 1)
    }


def test_sweep_processes_only_conflicting_updates_of_hot_account(
    spark, tables, many_partitions, monkeypatch
):
    event_counts = []
    original_sweep = form_queue._sweep
    monkeypatch.setattr(
        form_queue,
        "_sweep",
        lambda events_df: event_counts.append(events_df.count())
        or original_sweep(events_df),
    )
    updates = {n: (1, f"name{n}") for n in range(3000)}
    updates |= {
        0: (2, "ann"),
        2: (2, "ann"),
        900: (1, "ann"),
        1500: (1, "bob"),
        1501: (2, "bob"),
        1503: (2, "bob"),
    }
    forms = [
        make_account_form(n, username, f"{n}@mail.test", "update", user_id=user_id)
        for n, (user_id, username) in updates.items()
    ]
    tables.add("account_forms", forms).add(
        "app_users",
        [make_user(1, "ann", "a@mail.test"), make_user(2, "bob", "b@mail.test")],
    )
    assert_same_rows(
        accounts.apply_account_forms(spark, tables.path),
        replay_signups_and_changes(tables.path),
    )
    # Two existing accounts, six conflicting forms, and the first update in each of three conflict-free sequences.
    assert max(event_counts) == 2 + 6 + 3


def test_late_arriving_form_preserves_user_ids_and_new_account_can_be_updated(
    spark, tables, out_dir
):
    tables.add("app_users", [make_user(1, "old", "old@mail.test")]).add(
        "account_forms", [make_account_form(5, "ann", "ann@mail.test")]
    )
    accounts.register_accounts(spark, tables.path, out_dir)
    tables.add(
        "account_forms",
        [
            make_account_form(1, "bob", "bob@mail.test"),
            make_account_form(9, "anna", "ann@mail.test", "update", user_id=2),
        ],
    )
    accounts.register_accounts(spark, tables.path, out_dir)
    updated_df = accounts.update_accounts(spark, tables.path, users_dir=out_dir)
    assert to_sorted_rows(updated_df.select("user_id", "username")) == [
        (1, "old"),
        (2, "anna"),
        (3, "bob"),
    ]


def test_applies_valid_updates_and_quarantines_rejected_forms(spark, tables, out_dir):
    usernames = ["ann", "bob", "cat", "dan", "eve", "eve", None, "hal"]
    tables.add(
        "app_users",
        [
            make_user(user_id, username, f"{user_id}@mail.test")
            for user_id, username in enumerate(usernames, 1)
        ],
    )
    updates = [
        (1, "early", "1@mail.test"),
        (1, "anna", "1@mail.test"),
        (1, "x", "1@mail.test"),
        (2, "ann", "new@mail.test"),
        (3, "cat", "new@mail.test"),
        (4, "early", "4@mail.test"),
        (5, "eve", "five@mail.test"),
        (7, "gil", "7@mail.test"),
        (99, "hal2", "99@mail.test"),
        (None, "nobody", "0@mail.test"),
    ]
    tables.add(
        "account_forms",
        [
            make_account_form(n, *update[1:], "update", user_id=update[0])
            for n, update in enumerate(updates)
        ]
        * 2,
    )
    result = accounts.update_accounts(spark, tables.path, out_dir)

    outcomes = [
        row[-1]
        for row in assert_matches_sql(
            result, tables.path, accounts_sql.UPDATED_ACCOUNTS
        )
    ]
    assert outcomes == [
        "applied",
        "refused",
        "refused",
        "applied",
        "applied",
        "none",
        "applied",
        "none",
    ]
    assert to_sorted_rows(get_published_version(spark, out_dir).read("app_users"))[
        0
    ] == (1, "anna", "1@mail.test", "made-up-1")
    quarantine_df = (
        get_published_version(spark, out_dir)
        .read("quarantine")
        .select("form_id", "problem")
    )
    assert to_sorted_rows(quarantine_df) == [
        (2, "invalid"),
        (3, "refused"),
        (4, "refused"),
        (8, "ownerless"),
        (9, "ownerless"),
    ]


def test_audit_writes_invalid_rows_with_all_violated_constraints(
    spark, tables, out_dir
):
    tables.add(
        "app_users",
        [
            make_user(1, "🏡" * 20, "a@b.c"),
            make_user(2, "", "x" * 121),
            make_user(3, None, "a@b.c"),
        ],
    )
    tables.add("city_searches", []).add("valuation_requests", [])
    result = accounts.audit_constraints(spark, tables.path, out_dir)

    assert (
        len(assert_matches_sql(result, tables.path, accounts_sql.CONSTRAINT_VIOLATIONS))
        == 18
    )
    violations_by_id = {
        row.id: set(row.broken_rules)
        for row in get_published_version(spark, out_dir).read("offenders").collect()
    }
    assert violations_by_id == {
        2: {
            "app_users.username.min_length",
            "app_users.email.max_length",
            "app_users.email.email_shape",
        },
        3: {"app_users.username.not_null"},
    }


def test_quota_window_start_is_exclusive(spark, tables, many_partitions):
    rng = random.Random(2)
    hours_by_user = {
        1: [0, 720],
        2: [0, 719.999],
        3: [5] * 6,
        4: [rng.randrange(9000) for _ in range(2000)],
        None: [1],
    }
    requests = [
        (user_id, START_TIME + timedelta(hours=hour))
        for user_id, hours in hours_by_user.items()
        for hour in hours
    ] + [(5, None)]
    rows = [
        {"request_id": n, "user_id": user_id, "date_searched": timestamp}
        for n, (user_id, timestamp) in enumerate(requests)
    ]
    result = accounts.valuation_quota_usage(
        spark, tables.add("valuation_requests", rows).path
    )
    peaks = assert_matches_sql(result, tables.path, accounts_sql.QUOTA_PEAKS)
    assert [(row[2], row[4]) for row in peaks[:3]] == [
        (1, 5),
        (2, 5),
        (6, 10),
    ] and peaks[3][4] is None
