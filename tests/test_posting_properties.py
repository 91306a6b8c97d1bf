"""Property tests: posting equals the sequential model on random small ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bursar.operators import ledger
from bursar.schema import REQUEST_SCHEMAS, SCHEMAS
from test_ledger import _post_rows, _rows, sequential_posting

DAY = dt.date(2026, 1, 1)
TS = dt.datetime(2026, 3, 1)
money = st.one_of(st.none(), st.integers(-500, 3000).map(lambda c: Decimal(c) / 10))
methods = st.sampled_from(["Cash", "cash ", "ONLINE", "Cheque", "Card", " Cash", None])


@st.composite
def ledgers(draw):
    # Made-up ledgers for the test: a few (student, fee) pairs, some with two dues.
    n_pairs = draw(st.integers(1, 4))
    dues, due_id = [], 1
    for pair in range(n_pairs):
        for _ in range(draw(st.sampled_from([1, 1, 1, 2]))):
            total = Decimal(draw(st.integers(0, 5000))) / 10
            paid = draw(st.one_of(st.none(), st.integers(0, 600).map(lambda c: Decimal(c) / 10)))
            dues.append((due_id, 1, pair, total, paid, DAY, Decimal("0.00"), "Unpaid", None))
            due_id += 1
    receipts = [f"R{i}" for i in range(6)]
    payments = [(1, 1, 0, Decimal("1.00"), DAY, "Cash", draw(st.sampled_from(receipts)),
                  None, None)]
    requests = []
    for rid in range(1, draw(st.integers(1, 25)) + 1):
        row = (rid, 1, draw(st.integers(0, n_pairs)), draw(money), draw(methods),
               draw(st.sampled_from(receipts + [f"N{rid}", f"n{rid} "])), TS)
        requests.extend([row] * draw(st.sampled_from([1, 1, 1, 2])))
    return dues, payments, requests


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(ledgers(), st.sampled_from([1, 2, 10_000]), st.integers(1, 5), st.booleans())
def test_posting_equals_sequential_model(spark, data, fold_width, partitions, corrected):
    dues_rows, payment_rows, request_rows = data
    dues = spark.createDataFrame(dues_rows, SCHEMAS["dues"])
    payments = spark.createDataFrame(payment_rows, SCHEMAS["payments"])
    requests = spark.createDataFrame(request_rows, REQUEST_SCHEMAS["payment_requests"]) \
        .repartition(partitions)
    expected = sequential_posting(_rows(dues), _rows(payments), _rows(requests), corrected)
    result = ledger.record_payments(dues, payments, requests, corrected=corrected,
                                    fold_width=fold_width)
    assert _post_rows(result) == expected
