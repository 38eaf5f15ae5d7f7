"""Apply a queue of sign-ups and account updates in parallel, with the same result as sequential processing.

Forms affect each other only through a shared username, email or account. The queue is therefore split into connected
components, found in a logarithmic number of rounds regardless of chain length, and each component is replayed once, in
order. Two dependencies would merge everything into one component, so they are resolved speculatively and then verified:

- The id of a new account depends on all earlier sign-ups. Each pass uses the ids computed by the previous pass.
- A hot value may be requested by a third of all forms. Only the earliest of these are replayed. The others are deferred
  (``waits``) and rejected by a join if the replay shows the value in use at their queue position (``turn``). The
  earliest deferred forms for which the value is available are admitted to the next pass.

A pass that confirms its assumptions is exact, by induction over the queue. Any other pass corrects the earliest error.

A single account may also submit a third of all forms. Its updates to values that no other account holds or requests
cannot conflict, so only the first of each consecutive run of them is replayed, and a join propagates its outcome.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmark.operators.accounts import (
    FORM_ORDER_COLUMNS,
    INVALID,
    REGISTER,
    UNIQUE_COLUMNS,
    UPDATE,
    is_valid_form,
)
from hearthmark.operators.components import connected_components
from hearthmark.operators.joins import lookup_join
from hearthmark.operators.ordered import (
    min_before,
    sum_before,
    top_n_per_group,
    with_running,
)
from hearthmark.sources.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

STORED = "stored"
CREATED = "created"
UPDATED = "updated"
UNKNOWN_USER = "unknown_user"
SUCCESS_OUTCOMES = {STORED: STORED, REGISTER: CREATED, UPDATE: UPDATED}

# Maximum forms admitted per value in each pass. Up to 1,000, Spark applies the limit map-side, before any shuffle.
FIRST_IN_LINE = 1000
EVENTS_PER_BATCH = 10_000

# An event is a form, or an existing account that forms may touch. Existing accounts sort first, with a negative
# ``turn`` (sequence number). An account is keyed by the ``turn`` of the event that created it. An accepted event's
# values are valid up to the later turn in ``until``, or indefinitely if that is null.
EVENT_COLUMNS = ("turn", "kind", "account", *UNIQUE_COLUMNS)
REPLAY_SCHEMA = pa.schema(
    {
        "turn": pa.int64(),
        "account": pa.int64(),
        **dict.fromkeys((*UNIQUE_COLUMNS, "outcome"), pa.string()),
        "until": pa.int64(),
    }
)


def _replay_component(events: Iterable[tuple]) -> Iterator[tuple]:
    latest_by_account = {}
    username_counts = Counter()
    email_counts = Counter()
    for _, turn, kind, account, username, email in events:
        previous = latest_by_account.get(account)
        current_username, current_email = previous[2:4] if previous else (None, None)
        if kind == UPDATE and previous is None:
            yield turn, account, username, email, UNKNOWN_USER, None
        elif (
            kind != STORED
            and username_counts[username]
            and username != current_username
        ):
            yield turn, account, username, email, "username_taken", None
        elif kind != STORED and email_counts[email] and email != current_email:
            yield turn, account, username, email, "email_taken", None
        else:
            if previous:
                yield *previous, turn
                username_counts[current_username] -= 1
                email_counts[current_email] -= 1
            latest_by_account[account] = (
                turn,
                account,
                username,
                email,
                SUCCESS_OUTCOMES[kind],
            )
            username_counts[username] += 1
            email_counts[email] += 1
    yield from ((*event, None) for event in latest_by_account.values())


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in zip(*batch.to_pydict().values()))
    replayed = (
        row
        for _, group in groupby(events, lambda event: event[0])
        for row in _replay_component(group)
    )
    while rows := list(islice(replayed, EVENTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), REPLAY_SCHEMA)


def _sweep(events: DataFrame) -> DataFrame:
    """Replay ``events`` into ``REPLAY_SCHEMA`` rows. Events that share no key are resolved without leaving the JVM."""
    keys = array(
        *(xxhash64(lit(column), column) for column in ("account", *UNIQUE_COLUMNS))
    )
    event_keys = events.select(col("turn").alias("left"), explode(keys).alias("key"))
    shared_keys = materialize(
        event_keys.groupBy("key")
        .agg(F.min("left").alias("right"), F.count("*").alias("n"))
        .where("n > 1")
    )
    labelled = events.join(
        connected_components(event_keys.join(shared_keys, "key")).toDF(
            "turn", "component"
        ),
        "turn",
        "left",
    )

    outcome = (
        when(col("kind") == STORED, STORED)
        .when(col("kind") == REGISTER, CREATED)
        .otherwise(UNKNOWN_USER)
    )
    isolated = labelled.where("component IS NULL").select(
        "turn", "account", *UNIQUE_COLUMNS, outcome, lit(None)
    )
    connected = (
        labelled.dropna(subset="component")
        .repartition("component")
        .sortWithinPartitions("component", "turn")
    )
    replayed = connected.select("component", *EVENT_COLUMNS).mapInArrow(
        _replay_partition, from_arrow_schema(REPLAY_SCHEMA)
    )
    return materialize(replayed.union(isolated))


def _with_run_ids(events: DataFrame) -> DataFrame:
    """Add the account's ``next_turn`` and, for conflict-free updates, a ``run`` id: the turn that ends the run, or -1."""
    flagged = events
    is_conflict_free = col("kind") == UPDATE
    for column in UNIQUE_COLUMNS:
        shared_flags = events.groupBy(column).agg(
            (F.min("account") < F.max("account")).alias(f"{column}_shared")
        )
        flagged = lookup_join(flagged, shared_flags.where(f"{column}_shared"), [column])
        is_conflict_free &= col(f"{column}_shared").isNull()
    turn_col, free_col = col("turn"), col("free")
    lookahead = {
        "next_turn": min_before(turn_col),
        "run": min_before(when(~free_col, turn_col)),
    }
    flagged = with_running(
        flagged.select(*EVENT_COLUMNS, is_conflict_free.alias("free")),
        ["account"],
        [turn_col.desc()],
        **lookahead,
    )
    return materialize_as_parquet(
        flagged.withColumn("run", when(free_col, coalesce("run", lit(-1)))).drop("free")
    )


def _resolve_events(events: DataFrame) -> DataFrame:
    """Return the same result as :func:`_sweep`, but replay only the first event of each run of conflict-free updates."""
    if events.where(col("kind") == UPDATE).isEmpty():
        return _sweep(events)
    flagged = _with_run_ids(events)
    conflict_free = flagged.dropna(subset="run")
    run_starts = (
        conflict_free.groupBy("account", "run")
        .agg(F.min(struct(*EVENT_COLUMNS)).alias("first"))
        .select("first.*", "run")
    )
    to_replay = materialize_as_parquet(
        flagged.where("run IS NULL").select(*EVENT_COLUMNS, "run").union(run_starts)
    )
    replayed = _sweep(to_replay.drop("run")).join(
        to_replay.select("turn", "run"), "turn"
    )

    run_outcomes = replayed.dropna(subset="run").select(
        "account", "run", "outcome", "until"
    )
    run_continues = (col("outcome") == UPDATED) & (col("next_turn") != col("run"))
    valid_until = when(run_continues, col("next_turn")).otherwise(col("until"))
    propagated = lookup_join(
        conflict_free, run_outcomes, ["account", "run"]
    ).withColumn("until", valid_until)
    return materialize(
        replayed.where("run IS NULL")
        .select(*REPLAY_SCHEMA.names)
        .union(propagated.select(*REPLAY_SCHEMA.names))
    )


def _existing_account_events(queue: DataFrame, users: DataFrame) -> DataFrame:
    """Build an event for each existing account with an update, and for each requested value held by any other account."""
    update_user_ids = queue.where(col("kind") == UPDATE).select("user_id").distinct()
    events = users.join(update_user_ids, "user_id", "left_semi").select(
        "user_id", *UNIQUE_COLUMNS
    )
    for column in UNIQUE_COLUMNS:
        existing_values = (
            users.join(update_user_ids, "user_id", "left_anti")
            .select(column)
            .distinct()
        )
        requested_values = existing_values.join(
            queue.select(column).distinct(), column, "left_semi"
        )
        events = events.unionByName(requested_values, allowMissingColumns=True)
    events = materialize_as_parquet(
        events.withColumn("turn", -1 - monotonically_increasing_id())
    )
    return events.withColumns({"kind": lit(STORED), "account": col("turn")})


def _with_account_ids(queue: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the ``account`` each form would create or update. ``ids`` maps each ``user_id`` to its creation ``turn``."""
    joined = queue.join(
        ids.select("user_id", col("turn").alias("begun")), "user_id", "left"
    )
    account = when(col("kind") == REGISTER, col("turn")).when(
        col("begun") < col("turn"), col("begun")
    )
    return joined.select(*queue.columns, account.alias("account"))


def _admit_first_claims(queue: DataFrame, candidates: DataFrame) -> DataFrame:
    """Clear ``waits`` for the ``candidates`` that are among the earliest to request both their username and email."""
    for column in UNIQUE_COLUMNS:
        candidates = top_n_per_group(candidates, [column], ["turn"], FIRST_IN_LINE)
    ranked = queue.join(candidates.select("turn", "place"), "turn", "left")
    return ranked.withColumn("waits", col("waits") & col("place").isNull()).drop(
        "place"
    )


def _with_conflict_outcomes(deferred: DataFrame, replayed: DataFrame) -> DataFrame:
    """Add a rejection ``outcome`` to forms requesting a value that another account holds at their turn, else null."""
    if deferred.isEmpty():
        return deferred.limit(0).withColumn("outcome", lit(None).cast("string"))
    accepted = replayed.where(col("outcome").isin(*SUCCESS_OUTCOMES.values()))
    flagged, rejection_reasons = deferred, []
    for column in UNIQUE_COLUMNS:
        validity_intervals = accepted.selectExpr(
            column, "account AS holder", "turn AS since", "until"
        )
        matches = deferred.join(validity_intervals, column).where(
            "since < turn AND (until IS NULL OR turn < until)"
        )
        conflicts = matches.groupBy("turn").agg(
            bool_and(col("holder") != col("account")).alias(f"{column}_taken")
        )
        flagged = flagged.join(conflicts, "turn", "left")
        rejection_reasons.append(when(col(f"{column}_taken"), f"{column}_taken"))
    return materialize(
        flagged.select(*deferred.columns, coalesce(*rejection_reasons).alias("outcome"))
    )


def validate_forms_in_order(forms: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each distinct form and, if it is accepted, the ``account_id`` it creates or updates.

    Outcomes in order of precedence are 'unknown_user' (an update to an account that does not exist at that point),
    'invalid', 'username_taken' and 'email_taken'; all other forms are 'created' or 'updated'. A new account gets the
    highest id plus one, an update releases the old values, and a rejected form reserves nothing.
    """
    queue = materialize_as_parquet(
        with_running(forms, [], FORM_ORDER_COLUMNS, turn=sum_before(lit(1)))
    )
    existing_events = _existing_account_events(queue, users)
    max_user_id = users.agg(F.max("user_id")).first()[0] or 0
    existing_ids = existing_events.dropna(subset="user_id").select("turn", "user_id")
    tentative = _with_account_ids(queue.withColumn("waits", lit(True)), existing_ids)
    tentative = materialize_as_parquet(
        _admit_first_claims(tentative, queue.where(is_valid_form()))
    )
    for pass_number in count(1):
        eligible = tentative.where(is_valid_form()).dropna(subset="account")
        replayed = _resolve_events(
            eligible.where("NOT waits")
            .select(*EVENT_COLUMNS)
            .union(existing_events.select(*EVENT_COLUMNS))
        )
        deferred = _with_conflict_outcomes(eligible.where("waits"), replayed)

        created = replayed.where(col("outcome") == CREATED).select("turn")
        new_ids = with_running(created, [], ["turn"], earlier=sum_before(lit(1)))
        ids = materialize_as_parquet(
            existing_ids.union(new_ids.select("turn", col("earlier") + max_user_id + 1))
        )
        recomputed = _with_account_ids(
            tentative.withColumnRenamed("account", "guess"), ids
        )
        unresolved = deferred.where("outcome IS NULL")
        if (
            recomputed.where("account IS DISTINCT FROM guess").isEmpty()
            and unresolved.isEmpty()
        ):
            logger.info("The queue of forms was settled in %d passes.", pass_number)
            break
        tentative = materialize_as_parquet(
            _admit_first_claims(recomputed.drop("guess"), unresolved)
        )

    outcomes = replayed.select("turn", "outcome").union(
        deferred.select("turn", "outcome")
    )
    outcome = coalesce(
        "outcome", when(col("account").isNull(), UNKNOWN_USER).otherwise(INVALID)
    )
    validated = tentative.join(outcomes, "turn", "left").join(
        ids.toDF("account", "account_id"), "account", "left"
    )
    account_id = when(col("outcome").isin(CREATED, UPDATED), col("account_id"))
    return materialize(
        validated.select(
            *forms.columns, outcome.alias("outcome"), account_id.alias("account_id")
        )
    )


def upsert_accepted_forms(users: DataFrame, validated_forms: DataFrame) -> DataFrame:
    """Upsert the forms accepted by :func:`validate_forms_in_order`. Existing passwords are kept; new accounts have none."""
    latest = max_by(struct(*UNIQUE_COLUMNS), struct(*FORM_ORDER_COLUMNS)).alias("last")
    changes = (
        validated_forms.dropna(subset="account_id")
        .groupBy(col("account_id").alias("user_id"))
        .agg(latest)
    )
    merged_columns = {
        column: coalesce(col("last")[column], column) for column in UNIQUE_COLUMNS
    }
    return (
        users.join(changes, "user_id", "full")
        .withColumns(merged_columns)
        .select(*users.columns)
    )
