"""Tests for reconciling accepted, pending and stored orders. All orders are synthetic."""

import pytest

from tests.builders import NAN, frame
from tests.compare import assert_same_rows, get_physical_plan
from tests.routes import parametrize_slicing, shuffled
from tillwatch.operators.audits import reconcile_orders
from tillwatch.schemas import ORDER

pytestmark = pytest.mark.side_by_side


def payload(user="u", country="CR", product="Lamp", amount=10.0):
    return user, country, product, amount


NULLS = (None,) * 4

# Maps order ID to (accepted payloads, pending verdict count, stored payloads, expected finding).
CASES = {
    "intact": ([payload()], 1, [payload()], None),
    "lost": ([payload()] * 2, 0, [], "lost"),
    "undrained": ([payload()], 2, [], "undrained"),
    "only stored": ([], 0, [payload()], "never_accepted"),
    "only pending": ([], 1, [], "never_accepted"),
    "one of three matches": (
        [payload(amount=amount) for amount in (9.0, 10.0, 11.0)],
        0,
        [payload()],
        None,
    ),
    "each field matches another row": (
        [payload(user="v"), payload(amount=9.0)],
        0,
        [payload()],
        "altered",
    ),
    "other case": ([payload()], 0, [payload(product="lamp")], "altered"),
    "shifted letters": ([payload("u", "CR")], 0, [payload("uC", "R")], "altered"),
    "not a number": ([payload(amount=NAN)], 0, [payload(amount=NAN)], None),
    "signed zero": ([payload(amount=0.0)], 0, [payload(amount=-0.0)], None),
    "a stored null": ([payload()], 0, [payload(user=None)], "altered"),
    "only stored nulls": ([payload()], 1, [NULLS], "altered"),
    "nulls on both sides": ([NULLS], 1, [NULLS], None),
    "stored twice": ([payload()], 0, [payload()] * 2, None),
    "stored in three versions": (
        [payload()],
        0,
        [payload(user=user) for user in "tuv"],
        "altered",
    ),
    "": ([payload()], 0, [], "lost"),
    None: ([payload()], 1, [payload(amount=9.0)], "altered"),
}


def run_reconciliation(spark, accepted, pending, stored):
    pending = frame(spark, [(order_id,) for order_id in pending], "order_id string")
    return reconcile_orders(
        frame(spark, accepted, ORDER), pending, frame(spark, stored, ORDER)
    )


def count_shuffled_rows(plan):
    rows_written = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@parametrize_slicing
@pytest.mark.parametrize("copies", [1, 4])
def test_edge_cases_and_duplicates_yield_at_most_one_finding_per_id(
    spark, route, copies
):
    accepted = []
    pending = []
    stored = []
    expected = []
    for order_id, (
        accepted_payloads,
        pending_count,
        stored_payloads,
        finding,
    ) in CASES.items():
        accepted += [(order_id, *values) for values in accepted_payloads] * copies
        pending += [order_id] * pending_count * copies
        stored += [(order_id, *values) for values in stored_payloads]
        if finding:
            expected.append(
                (
                    order_id,
                    finding,
                    len(accepted_payloads) * copies,
                    bool(stored_payloads),
                    bool(pending_count),
                )
            )
    assert_same_rows(run_reconciliation(spark, accepted, pending, stored), expected)


def test_empty_inputs_yield_no_findings(spark):
    assert_same_rows(run_reconciliation(spark, [], [], []), [])


@shuffled
def test_orders_are_shuffled_once(spark):
    findings = run_reconciliation(
        spark, [("a", *payload())], ["b"], [("c", *payload())]
    )
    assert get_physical_plan(findings).count("hashpartitioning") == 1


@pytest.mark.settings({"spark.sql.adaptive.enabled": "false"})
@pytest.mark.parametrize(("sent", "verdicts"), [(50_000, 1), (1, 50_000)])
def test_hot_order_id_is_partially_aggregated_before_shuffle(spark, sent, verdicts):
    findings = run_reconciliation(
        spark,
        [("busy", *payload())] * sent + [("rare", *payload())],
        ["busy"] * verdicts,
        [],
    )
    assert_same_rows(
        findings.collect(),
        [("busy", "undrained", sent, False, True), ("rare", "lost", 1, False, False)],
    )
    assert (
        0 < count_shuffled_rows(findings._jdf.queryExecution().executedPlan()) < 1_000
    )
