"""Set-based ledger changes: posting payments, late fines, status rules, awards and statements.

Each operation takes whole request DataFrames rather than one call at a time, and returns new
tables plus one outcome row per request. Nothing is updated in place; publishing the new
tables as a snapshot is the caller's step (see ``bursar.plans.jobs``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursar.functions.enums import canonical, in_domain, loose
from bursar.operators.rollups import approved
from bursar.operators.sequencing import carry_forward, dense_index, running_total
from bursar.schema import MONEY, PAYMENT_METHODS, SCHEMAS
from bursar.session import cut_lineage

DEFAULT_AS_OF = dt.date(2026, 12, 31)
OVERDUE_FINE_PER_DAY = "100.00"

# Dues with at most this many undecided payments are decided inside one row (bounded arrays),
# larger ones in rounds of running sums spread over many tasks.
FOLD_WIDTH = 10_000
_BALANCE = T.DecimalType(12, 2)

OUTCOME_COLUMNS = ["request_id", "outcome", "due_id", "amount_paid", "status"]
# A decided request: its own values, its due, and what became of both.
_POSTED = ["seq", "request_id", "student_id", "fee_id", "amount", "method", "receipt_no", "due_id",
           "outcome", "amount_paid", "status"]


def _default_now(as_of: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_of, dt.time())


@dataclass(frozen=True)
class PostingResult:
    """Outcome of posting a batch of payment requests."""

    outcomes: DataFrame        # one row per request row: OUTCOME_COLUMNS
    dues: DataFrame            # the dues table after the batch
    changed_dues: DataFrame    # the rows of it that the batch changed
    new_payments: DataFrame    # accepted requests as payments rows
    payments: DataFrame        # payments after the batch (old rows plus new ones)
    receipts: DataFrame        # normalised receipts of every request of the batch


def _paid_status(old_paid: Column, amount: Column, total: Column, corrected: bool) -> Column:
    """Status after an accepted payment.

    The standard rule counts the payment twice (old + 2 x amount); the corrected rule tests the
    amount actually paid (old + amount).
    """
    reached = (old_paid + amount) if corrected else (old_paid + amount + amount)
    return F.when(reached >= total, F.lit("Paid")).otherwise(F.lit("Partial"))


def _fold(cands: DataFrame) -> DataFrame:
    """Accept payments per due sequentially, inside one row per due (bounded group size).

    ``cands``: due_id, seq, amount, bal (all candidates valid). Returns the accepted
    (due_id, seq, amount, bal_before).
    """
    grouped = cands.groupBy("due_id").agg(
        F.first("bal").cast(_BALANCE).alias("bal"),
        F.array_sort(F.collect_list(F.struct("seq", "amount"))).alias("reqs"))
    acc_t = T.ArrayType(T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("amount", MONEY),
        T.StructField("bal_before", _BALANCE)]))
    init = F.struct(F.col("bal"), F.lit(None).cast(acc_t).alias("acc"))

    def step(state, req):
        take = req["amount"] <= state["bal"]
        entry = F.struct(req["seq"].alias("seq"), req["amount"].alias("amount"),
                         state["bal"].alias("bal_before"))
        new_acc = F.when(state["acc"].isNull(), F.array(entry)).otherwise(
            F.array_append(state["acc"], entry))
        return F.when(take, F.struct((state["bal"] - req["amount"]).cast(_BALANCE).alias("bal"),
                                     new_acc.alias("acc"))).otherwise(state)

    folded = grouped.select("due_id", F.aggregate("reqs", init, step)["acc"].alias("acc"))
    return folded.select("due_id", F.explode("acc").alias("a")).select(
        "due_id", "a.seq", "a.amount", "a.bal_before")


def _halve(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide each due's payments up to the one that takes its balance below half.

    ``live``: due_id, seq, amount, bal, no amount above the balance. Until the balance has halved,
    every payment of up to half of it fits. So these are added up, in blocks of positions that
    spread one due over many tasks; a larger payment fits if it is no more than what they leave,
    and the first that fits ends the round. Returns the accepted (due_id, seq, amount, bal_before)
    and each unfinished due's state (due_id, bal, last).
    """
    small = F.col("amount") * 2 <= F.col("bal")
    summed = running_total(live.withColumn("part", F.when(small, F.col("amount"))),
                           "due_id", "seq", "part", "taken")
    before = F.col("bal") - F.col("taken") + F.coalesce(F.col("part"), F.lit(0))
    summed = summed.withColumn("bal_before", before.cast(_BALANCE))
    ends = F.when(F.col("part").isNotNull(), F.col("taken") * 2 > F.col("bal")).otherwise(
        F.col("amount") <= F.col("bal_before"))
    summed = cut_lineage(summed.withColumn("ends", ends)
                         .select("due_id", "seq", "amount", "bal_before", "part", "ends"))
    last = summed.filter("ends").groupBy("due_id").agg(
        F.min_by(F.struct("seq", (F.col("bal_before") - F.col("amount")).cast(_BALANCE)
                          .alias("bal")), F.col("seq")).alias("end"))
    state = last.select("due_id", "end.bal", F.col("end.seq").alias("last"))
    accepted = (summed.join(state.select("due_id", "last"), "due_id", "left")
                .filter((F.col("part").isNotNull() & (F.col("last").isNull()
                                                      | (F.col("seq") <= F.col("last"))))
                        | (F.col("seq") == F.col("last")))
                .select("due_id", "seq", "amount", "bal_before"))
    return accepted, state


def accept_in_order(cands: DataFrame, fold_width: int = FOLD_WIDTH) -> tuple[DataFrame, int]:
    """Accept each due's payments one after the other where they fit its balance.

    ``cands``: due_id, seq, amount, bal0, all valid. A due with up to ``fold_width`` undecided
    payments is decided inside one row. Larger ones are never held by a single task: a round
    decides their payments until the balance has halved and drops those above what is left, so
    there are at most as many rounds as the balance in cents has binary digits (34), however many
    payments are accepted. Returns the accepted (due_id, seq, amount, bal_before) and the number
    of rounds.
    """
    live = cands.select("due_id", "seq", "amount", F.col("bal0").cast(_BALANCE).alias("bal")) \
        .filter(F.col("amount") <= F.col("bal"))
    accepted, rounds = None, 0
    while True:
        sizes = live.groupBy("due_id").agg(F.count(F.lit(1)).alias("n"))
        sized = live.join(sizes, "due_id")
        folded = _fold(sized.filter(F.col("n") <= fold_width))
        accepted = folded if accepted is None else accepted.unionByName(folded)
        if sizes.filter(F.col("n") > fold_width).isEmpty():
            return accepted, rounds
        large = cut_lineage(sized.filter(F.col("n") > fold_width).drop("n"))
        taken, state = _halve(large)
        accepted, rounds = accepted.unionByName(taken), rounds + 1
        live = cut_lineage(large.drop("bal").join(state, "due_id").filter(
            (F.col("seq") > F.col("last")) & (F.col("amount") <= F.col("bal"))).drop("last"))


def _outcome(accepted: Column, left: Column) -> Column:
    """First matching outcome of a request; ``left`` is the due's balance when it comes in."""
    return (F.when(F.col("n_due").isNull() | ((F.col("n_due") == 1) & F.col("bal0").isNull()),
                   F.lit("no_due"))
            .when(F.col("n_due") > 1, F.lit("ambiguous_due"))
            .when(F.col("used"), F.lit("used_receipt"))
            .when(accepted, F.lit("accepted"))
            .when(F.col("amount") > left, F.lit("exceeds_balance"))
            .otherwise(F.lit("invalid")))


def _post_in_rows(requests: DataFrame, due_keys: DataFrame, corrected: bool) -> DataFrame:
    """Post requests of dues that have few: one after the other, inside one row per due.

    The rows move once: they are grouped by the same key that finds their due.
    """
    state_t = T.StructType([T.StructField("bal", _BALANCE), T.StructField("status", T.StringType()),
                            T.StructField("accepted", T.BooleanType())])
    values = [c for c in requests.columns if c not in ("student_id", "fee_id", "seq")]
    grouped = (requests.join(due_keys, ["student_id", "fee_id"], "left")
               .groupBy("student_id", "fee_id", *due_keys.columns[2:])
               .agg(F.array_sort(F.collect_list(F.struct("seq", *values))).alias("request")))

    def step(states, req):
        now = F.element_at(states, -1)
        fits = req["open"] & (req["amount"] <= now["bal"])
        paid = F.struct((now["bal"] - req["amount"]).cast(_BALANCE).alias("bal"),
                        _paid_status(F.col("total_fee") - now["bal"], req["amount"],
                                     F.col("total_fee"), corrected).alias("status"),
                        F.lit(True).alias("accepted"))
        same = F.struct(now["bal"].alias("bal"), now["status"].alias("status"),
                        F.lit(False).alias("accepted"))
        return F.array_append(states, F.when(fits, paid).otherwise(same).cast(state_t))

    first = F.struct(F.col("bal0").alias("bal"), F.col("status0").alias("status"),
                     F.lit(False).alias("accepted")).cast(state_t)
    states = F.aggregate("request", F.array(first), step)
    rows = (grouped.withColumn("state", F.slice(states, F.lit(2), F.size("request")))
            .withColumn("row", F.explode(F.arrays_zip("request", "state")))
            .select("student_id", "fee_id", *due_keys.columns[2:], "row.request.*", "row.state.*"))
    return rows.select(*_POSTED[:-3], _outcome(F.col("accepted"), F.col("bal")).alias("outcome"),
                       F.coalesce(F.col("total_fee") - F.col("bal"), F.col("paid0")).cast(MONEY)
                       .alias("amount_paid"), "status")


def _post_in_rounds(requests: DataFrame, due_keys: DataFrame, corrected: bool,
                    fold_width: int) -> DataFrame:
    """Post requests of dues that have too many for one row, spread over many tasks.

    ``due_keys`` holds the dues of these requests only, so it is small and the requests stay where
    they are. Payments are accepted by ``accept_in_order``; every request then gets the state left
    by the last one accepted up to it.
    """
    r = cut_lineage(requests.join(F.broadcast(due_keys), ["student_id", "fee_id"], "left"))
    cands = r.filter((F.col("n_due") == 1) & F.col("open")).select("due_id", "seq", "amount", "bal0")
    accepted = accept_in_order(cands, fold_width)[0]
    old_paid = F.col("total_fee") - F.col("bal_before")
    events = accepted.join(F.broadcast(due_keys.select("due_id", "total_fee")), "due_id").select(
        "due_id", "seq", F.col("seq").alias("e_seq"),
        (old_paid + F.col("amount")).cast(MONEY).alias("e_paid"),
        _paid_status(old_paid, F.col("amount"), F.col("total_fee"), corrected).alias("e_status"))
    with_due = r.filter("n_due = 1")
    after = carry_forward(cut_lineage(events), with_due, "due_id", "seq",
                          ["e_seq", "e_paid", "e_status"])
    none = [F.lit(None).cast(t).alias(c) for c, t in
            (("e_seq", "bigint"), ("e_paid", MONEY), ("e_status", "string"))]
    rows = after.unionByName(r.filter("n_due IS NULL OR n_due > 1").select("*", *none))
    paid = F.coalesce(F.col("e_paid"), F.col("paid0"))
    own = F.coalesce(F.col("e_seq") == F.col("seq"), F.lit(False))
    return rows.select(*_POSTED[:-3], _outcome(own, F.col("total_fee") - paid).alias("outcome"),
                       paid.cast(MONEY).alias("amount_paid"),
                       F.when(F.col("e_seq").isNotNull(), F.col("e_status"))
                       .otherwise(F.col("status0")).alias("status"))


def _due_keys(dues: DataFrame) -> DataFrame:
    """Dues per student and fee: how many, and the single one's values."""
    one = F.when(F.count(F.lit(1)) == 1, F.max_by(
        F.struct("due_id", "total_fee", "amount_paid", "status"), F.col("due_id")))
    return dues.groupBy("student_id", "fee_id").agg(
        F.count(F.lit(1)).alias("n_due"), one.alias("d")).select(
        "student_id", "fee_id", "n_due", "d.due_id", "d.total_fee",
        F.col("d.amount_paid").alias("paid0"), F.col("d.status").alias("status0"),
        (F.col("d.total_fee") - F.col("d.amount_paid")).cast(_BALANCE).alias("bal0"))


def record_payments(dues: DataFrame, payments: DataFrame, requests: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF, corrected: bool = False,
                    order: list[str] | None = None, seen_receipts: DataFrame | None = None,
                    now: dt.datetime | None = None, fold_width: int = FOLD_WIDTH,
                    first_payment_id: Column | int | None = None) -> PostingResult:
    """Post payment requests against dues, one at a time in ``order`` (default request_id).

    First matching outcome per request row (identical repeated rows count once per copy):
    'no_due' (no due for the student and fee, or its balance is NULL), 'ambiguous_due'
    (several), 'used_receipt' (receipt already in payments, in ``seen_receipts`` or on an earlier
    request, ignoring case and trailing blanks), 'exceeds_balance', 'invalid' (amount NULL or
    not above 0, or an unknown method), else 'accepted'. Each request sees the balances left by
    earlier ones; a rejected request uses up nothing.

    Plan: number the requests globally; mark used receipts by the first position of each; then
    decide the requests of a due together. A student and fee with up to ``fold_width`` requests
    are decided inside one row, the few with more in rounds that spread them over many tasks.
    """
    now = now or _default_now(as_of)
    order = order or ["request_id"]
    columns = ["request_id", "student_id", "fee_id", "amount", "method", "receipt_no"]
    req = dense_index(requests.select(*dict.fromkeys([*columns, *order])),
                      [*order, "request_id", "amount", "receipt_no", "method"]) \
        .select("seq", *columns)

    # A receipt is used if the ledger has it (position -1) or an earlier request.
    known = payments.select(loose(F.col("receipt_no")).alias("rnorm"))
    if seen_receipts is not None:
        known = known.unionByName(seen_receipts.select("rnorm"))
    first = (req.select(loose(F.col("receipt_no")).alias("rnorm"), "seq")
             .unionByName(known.withColumn("seq", F.lit(-1).cast("bigint")))
             .groupBy("rnorm").agg(F.min("seq").alias("first_seq")))
    used = F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False))
    valid = F.coalesce((F.col("amount") > 0) & in_domain(F.col("method"), PAYMENT_METHODS),
                       F.lit(False))
    r = cut_lineage(req.join(first, loose(F.col("receipt_no")) == F.col("rnorm"), "left")
                    .select(*req.columns, used.alias("used"), (valid & ~used).alias("open")))

    # At most one in fold_width requests gives a row here, so these keys can be broadcast.
    large = cut_lineage(r.groupBy(F.col("student_id").alias("s"), F.col("fee_id").alias("f"))
                        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > fold_width)
                        .drop("n"))
    if large.isEmpty():
        posted = _post_in_rows(r, _due_keys(dues), corrected)
    else:
        among = F.col("student_id").eqNullSafe(F.col("s")) & F.col("fee_id").eqNullSafe(F.col("f"))
        few, many = (r.join(F.broadcast(large), among, how) for how in ("left_anti", "left_semi"))
        # Only these dues move to be grouped.
        their_dues = cut_lineage(_due_keys(dues.join(F.broadcast(large), among, "left_semi")))
        posted = _post_in_rows(few, _due_keys(dues), corrected).unionByName(
            _post_in_rounds(many, their_dues, corrected, fold_width))
    posted = cut_lineage(posted)
    accepted = posted.filter("outcome = 'accepted'")

    # New dues: the state after the last accepted payment of each due.
    final = accepted.groupBy("due_id").agg(
        F.max_by(F.struct("amount_paid", "status"), F.col("seq")).alias("f"))
    touched = F.col("f").isNotNull()
    replaced = {
        "amount_paid": F.when(touched, F.col("f.amount_paid")).otherwise(F.col("amount_paid")),
        "status": F.when(touched, F.col("f.status")).otherwise(F.col("status")),
        "last_updated": F.when(touched, F.lit(now).cast("timestamp"))
        .otherwise(F.col("last_updated")),
    }
    new_dues, changed_dues = (dues.join(final, "due_id", how).select(
        *[replaced.get(c, F.col(c)).alias(c) for c in dues.columns]) for how in ("left", "inner"))

    # Accepted requests become payments, numbered after the largest payment id.
    start = first_payment_id
    if start is None:
        start = payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0] + 1
    paying = accepted.select("seq", "student_id", "fee_id", "amount", "method", "receipt_no")
    new_payments = dense_index(paying, ["seq"], name="payment_id", start=start).select(
        "payment_id", "student_id", "fee_id", F.col("amount").alias("amount_paid"),
        F.lit(as_of).cast("date").alias("payment_date"),
        canonical(F.col("method"), PAYMENT_METHODS).alias("payment_method"),
        "receipt_no", F.lit(None).cast("string").alias("remarks"),
        F.lit(now).cast("timestamp").alias("created_at"))
    all_payments = payments.unionByName(new_payments)
    receipts = req.select(loose(F.col("receipt_no")).alias("rnorm")).distinct()
    return PostingResult(posted.select(*OUTCOME_COLUMNS, "seq"), new_dues, changed_dues,
                         new_payments, all_payments, receipts)


def _late(as_of: dt.date) -> Column:
    """Whether a due is to be moved to Overdue."""
    return F.coalesce(F.col("status").isin("Unpaid", "Partial")
                      & (F.col("due_date") < F.lit(as_of)), F.lit(False))


def late_dues(dues: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The dues that ``apply_late_fines`` changes."""
    return dues.where(_late(as_of))


def apply_late_fines(dues: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     fine_per_day: str | None = None, corrected: bool = False,
                     now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Move Unpaid and Partial dues past their due date to Overdue and fine them.

    By the standard rule, every such due moves into Overdue and the transition rule then sets
    the fine to max(old fine, days x 100), whatever ``fine_per_day`` says. The corrected rule
    uses ``fine_per_day``. A NULL old fine stays NULL; Overdue dues are not fined again.
    Returns (new dues, per-due outcome: due_id, status, late_fine, changed).
    """
    now = now or _default_now(as_of)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    rate_ = F.lit(fine_per_day if corrected else OVERDUE_FINE_PER_DAY).cast(MONEY)
    fined = F.when(F.col("late_fine").isNull(), F.lit(None).cast(MONEY)).otherwise(
        F.greatest(F.col("late_fine"), (days * rate_).cast(MONEY)))
    marked = dues.withColumn("changed", _late(as_of))
    changed = F.col("changed")
    replaced = {
        "status": F.when(changed, F.lit("Overdue")).otherwise(F.col("status")),
        "late_fine": F.when(changed, fined).otherwise(F.col("late_fine")).cast(MONEY),
        "last_updated": F.when(changed, F.lit(now).cast("timestamp"))
        .otherwise(F.col("last_updated")),
    }
    new = marked.select(*[replaced.get(c, F.col(c)).alias(c) for c in dues.columns],
                        "changed")
    outcome = new.select("due_id", "status", "late_fine", "changed")
    return new.drop("changed"), outcome


def refresh_due_status(dues: DataFrame, payments: DataFrame) -> DataFrame:
    """The insert rule of payments: dues that received a payment row get their status reset.

    For dues whose (student_id, fee_id) appears in ``payments``: stored paid >= total gives
    'Paid' and fine 0; stored paid > 0 gives 'Partial'; otherwise nothing changes. The payment
    amount itself is not added. Returns every due with due_id, amount_paid, status, late_fine,
    changed.
    """
    hit_keys = payments.select("student_id", "fee_id").distinct().withColumn("_hit", F.lit(True))
    j = dues.join(hit_keys, ["student_id", "fee_id"], "left")
    hit = F.col("_hit").isNotNull()
    full = hit & (F.col("amount_paid") >= F.col("total_fee"))
    part = hit & ~F.coalesce(full, F.lit(False)) & (F.col("amount_paid") > 0)
    status = (F.when(F.coalesce(full, F.lit(False)), F.lit("Paid"))
              .when(F.coalesce(part, F.lit(False)), F.lit("Partial"))
              .otherwise(F.col("status")))
    fine = F.when(F.coalesce(full, F.lit(False)), F.lit(0).cast(MONEY)).otherwise(
        F.col("late_fine"))
    out = j.select("due_id", "amount_paid", status.alias("status"),
                   fine.cast(MONEY).alias("late_fine"), F.col("status").alias("_old_status"),
                   F.col("late_fine").alias("_old_fine"))
    changed = ~(F.col("status").eqNullSafe(F.col("_old_status"))
                & F.col("late_fine").eqNullSafe(F.col("_old_fine")))
    return out.select("due_id", "amount_paid", "status", "late_fine", changed.alias("changed"))


def overdue_transition_fine(old: DataFrame, new: DataFrame,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The update rule of dues: a change into Overdue raises the fine to days x 100 at least.

    Applies when the new status is Overdue and the old one is neither NULL nor Overdue; the new
    fine is max(old fine, (as_of - due_date) x 100), NULL if the old fine is NULL. Returns
    due_id, status and late_fine of the new rows.
    """
    o = old.select("due_id", F.col("status").alias("old_status"),
                   F.col("late_fine").alias("old_fine"), F.col("due_date").alias("old_due"))
    j = new.join(o, "due_id", "left")
    fires = ((F.col("status") == "Overdue") & F.col("old_status").isNotNull()
             & (F.col("old_status") != "Overdue"))
    days = F.datediff(F.lit(as_of), F.col("old_due"))
    fine = F.when(F.col("old_fine").isNull(), F.lit(None).cast(MONEY)).otherwise(
        F.greatest(F.col("old_fine"), (days * F.lit(OVERDUE_FINE_PER_DAY).cast(MONEY))
                   .cast(MONEY)))
    return j.select("due_id", "status",
                    F.when(F.coalesce(fires, F.lit(False)), fine).otherwise(F.col("late_fine"))
                    .cast(MONEY).alias("late_fine"))


def award_scholarships(students: DataFrame, scholarships: DataFrame, dues: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Decide award requests by GPA and price each award from one of the student's dues.

    'unknown' when the student or scheme does not exist; 'rejected' when the student's GPA is
    below the scheme's minimum (a NULL on either side passes; income, activity and student
    status are not checked); else 'approved' with award = total_fee of the student's due with
    the lowest due_id x coverage / 100, rounded to cents (NULL without a due).
    """
    lowest_due = dues.groupBy("student_id").agg(
        F.min_by("total_fee", F.col("due_id")).alias("first_fee"))
    s = students.select("student_id", "gpa").groupBy("student_id").agg(
        F.first("gpa").alias("gpa"), F.lit(True).alias("_s"))
    sc = scholarships.groupBy("scholarship_id").agg(
        F.first("min_gpa_required").alias("min_gpa"),
        F.first("coverage_percent").alias("coverage"), F.lit(True).alias("_sc"))
    j = (requests.join(s, "student_id", "left").join(sc, "scholarship_id", "left")
         .join(lowest_due, "student_id", "left"))
    known = F.col("_s").isNotNull() & F.col("_sc").isNotNull()
    below = F.coalesce(F.col("gpa") < F.col("min_gpa"), F.lit(False))
    outcome = (F.when(~known, F.lit("unknown")).when(below, F.lit("rejected"))
               .otherwise(F.lit("approved")))
    award = F.round(F.col("first_fee") * F.col("coverage") / F.lit(100).cast("decimal(3,0)"), 2)
    return j.select("request_id", "student_id", "scholarship_id", outcome.alias("outcome"),
                    F.when(outcome == "approved", award).cast(MONEY).alias("award"))


def application_changes(applications: DataFrame, decisions: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF,
                        keep_others: bool = False) -> tuple[DataFrame, DataFrame]:
    """Approved decisions as rows for the applications: (changed rows, new rows).

    Existing applications of an approved pair (student_id, scholarship_id) get status 'Approved',
    approved_date ``as_of`` and the award, keeping their other columns. A pair without an
    application gains a row with the next ids above the current maximum, in order of the pair's
    first request. With ``keep_others`` the unchanged rows come along with the changed ones.
    """
    pairs = (decisions.filter(F.col("outcome") == "approved")
             .groupBy("student_id", "scholarship_id")
             .agg(F.min_by("award", F.col("request_id")).alias("award"),
                  F.min("request_id").alias("first_request")))
    existing_pairs = applications.select("student_id", "scholarship_id").distinct()
    cols = SCHEMAS["scholarship_applications"].fieldNames()
    hit = F.col("first_request").isNotNull()
    replaced = {
        "status": F.when(hit, F.lit("Approved")).otherwise(F.col("status")),
        "approved_date": F.when(hit, F.lit(as_of).cast("date"))
        .otherwise(F.col("approved_date")),
        "awarded_amount": F.when(hit, F.col("award")).otherwise(F.col("awarded_amount"))
        .cast(MONEY),
    }
    updated = applications.join(pairs, ["student_id", "scholarship_id"],
                                "left" if keep_others else "inner").select(
        *[replaced.get(c, F.col(c)).alias(c) for c in cols])
    fresh = pairs.join(existing_pairs, ["student_id", "scholarship_id"], "left_anti")
    start = applications.agg(F.coalesce(F.max("application_id"), F.lit(0))).first()[0] + 1
    added = dense_index(fresh, ["first_request", "student_id", "scholarship_id"],
                        name="application_id", start=start).select(
        "application_id", "student_id", "scholarship_id",
        F.lit(as_of).cast("date").alias("applied_date"), F.lit("Approved").alias("status"),
        F.lit(as_of).cast("date").alias("approved_date"),
        F.col("award").cast(MONEY).alias("awarded_amount"),
        F.lit(None).cast("string").alias("reviewed_by"),
        F.lit(None).cast("string").alias("remarks"))
    return updated, added


def upsert_applications(applications: DataFrame, decisions: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The applications after ``application_changes``; doing it again changes nothing."""
    updated, added = application_changes(applications, decisions, as_of, keep_others=True)
    return updated.unionByName(added)


def _only(df: DataFrame, student_ids: DataFrame | list[int] | None) -> DataFrame:
    """Rows of the given students: a list becomes an IN filter that reaches the Parquet scan;
    a DataFrame of ids (any size) is a semi-join."""
    if student_ids is None:
        return df
    if isinstance(student_ids, DataFrame):
        return df.join(student_ids.select("student_id"), "student_id", "left_semi")
    return df.filter(F.col("student_id").isin(list(student_ids)))


def student_statement(students: DataFrame, dues: DataFrame, applications: DataFrame,
                      scholarships: DataFrame,
                      student_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Statement of the given students (all when ``student_ids`` is None): profile, every due
    and every approved award; m dues and n awards give max(m,1) x max(n,1) rows."""
    s = _only(students.select("student_id", "reg_no", "full_name", "program", "semester",
                              "gpa"), student_ids)
    if isinstance(student_ids, list):
        dues = _only(dues, student_ids)
        applications = _only(applications, student_ids)
    d = dues.select("student_id", "total_fee", "amount_paid",
                    (F.col("total_fee") - F.col("amount_paid")).alias("balance"), "late_fine",
                    "status")
    a = approved(applications).select("student_id", "scholarship_id", "awarded_amount")
    sc = scholarships.select("scholarship_id", "scholarship_name", "scholarship_type")
    return (s.join(d, "student_id", "left").join(a, "student_id", "left")
            .join(sc, "scholarship_id", "left")
            .select("student_id", "reg_no", "full_name", "program", "semester", "gpa",
                    "total_fee", "amount_paid", F.col("balance").cast("decimal(11,2)")
                    .alias("balance"), "late_fine", "status",
                    F.coalesce(F.col("awarded_amount"), F.lit(0)).cast(MONEY)
                    .alias("scholarship_awarded"),
                    "scholarship_name", "scholarship_type"))


def student_payment_history(payments: DataFrame,
                            student_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Payments of the given students (all when None), newest first within each student."""
    p = _only(payments, student_ids)
    return (p.select("student_id", "payment_id", "amount_paid", "payment_date",
                     "payment_method", "receipt_no")
            .orderBy("student_id", F.col("payment_date").desc_nulls_last()))
