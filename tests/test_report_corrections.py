"""Reports against small tables with results worked out by hand, nulls and repeats included."""

from datetime import date, datetime
from decimal import Decimal

from meridian.operators.relational import null_aware_anti_join
from meridian.plans.activity import free_bet_flow, product_preferences
from meridian.plans.receivables import gateway_settlements, match_card_payments
from meridian.plans.reconciliation import eob_waterfall_match


def test_a_payout_is_no_bet_placed(spark):
    issued = spark.createDataFrame([(1, date(2024, 1, 1), '{"amount": 5}')], "player_id long, day date, promo_json string")
    bets = spark.createDataFrame([(1, date(2024, 1, 1), 5.0, None), (1, date(2024, 1, 1), None, 9.0)], "player_id long, day date, stake double, payout double")
    (row,) = free_bet_flow(issued, bets).collect()
    assert (row["issued"], row["placed"], row["won"], row["placed_amount"], row["won_amount"]) == (1, 1, 1, Decimal(5), Decimal(9))


def test_a_replayed_round_counts_once_for_the_favourite(spark):
    at = datetime(2024, 1, 1, 12)
    rounds = [(1, 1, 7, at, "poker", "won", 6.0)] * 2 + [(2, 1, 7, at, "casino", "lost", 10.0)]
    frame = spark.createDataFrame(rounds, "round_id long, market int, player_id long, played_at timestamp, game_type string, outcome string, stake double")
    (row,) = product_preferences(frame).collect()
    assert row["favourite"] == "casino"


def test_card_settlements_and_their_payments(spark):
    """Two payments share a charge, one charge was never posted, one line is a replayed copy, and one payout has not arrived."""
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    transfers = spark.createDataFrame([(1, date(2024, 1, 5)), (2, None)], "id long, deposited_on date")
    rows = [(10, 1, "charge", "ch_a", "97.00", "3.01", None), (10, 1, "charge", "ch_a", "97.00", "3.01", None),
            (11, 1, "charge", "ch_x", "9.70", "0.30", "sale (Portal Transaction ch_b)"), (12, 1, "charge", "ch_lost", "5.00", "0.10", None),
            (13, 1, "refund", "ch_b", "-4.00", "0.00", None), (14, 1, "refund", "ch_b", "-1.00", "-0.10", None),
            (15, 1, "transfer", None, "-103.70", "0.00", None), (16, 2, "charge", "ch_c", "7.00", "0.10", None)]
    lines = spark.createDataFrame([(*r[:4], money(r[4]), money(r[5]), r[6]) for r in rows],
                                  "id long, transfer_id long, type string, charge_id string, net decimal(18,2), fee decimal(18,2), description string")
    paid = [(1, 5, "ch_a", "cc", "50.00", None), (2, 6, "ch_a", "cc", "50.01", None), (3, 7, "ch_b", "cc", "10.00", None),
            (4, 7, None, "ref", "-5.10", None), (5, 8, "ch_c", "cc", "7.10", None), (6, 7, "ch_b", "cc", "10.00", 3)]
    payments = spark.createDataFrame([(*p[:4], money(p[4]), p[5]) for p in paid],
                                     "id long, invoice_id long, reference string, method string, amount decimal(18,2), voided_by long")
    settlements = gateway_settlements(transfers, lines)
    assert {(r["flow"], r["reference"]): (r["net"], r["fee"]) for r in settlements.collect()} == {
        ("payment", "ch_a"): (money(97), money("3.01")), ("payment", "ch_b"): (money("9.70"), money("0.30")),
        ("payment", "ch_lost"): (money(5), money("0.10")), ("refund", "ch_b"): (money(-5), money("-0.10"))}
    found = {r["payment_id"]: (r["settled"], r["adjustment"]) for r in match_card_payments(settlements, payments).collect()}
    assert found == {1: (money(50), money("1.50")), 2: (money("50.01"), money("1.51")), 3: (money(10), money("0.30")), 4: (money("-5.10"), money("-0.10"))}


def test_nothing_is_in_an_empty_set(spark):
    values = spark.createDataFrame([(1,), (None,)], "a long")
    assert null_aware_anti_join(values, spark.createDataFrame([], "b long"), "a", "b").count() == 2


def test_traces_that_end_in_zeros_match_on_the_empty_key(spark):
    day = date(2024, 1, 5)
    deposits = spark.createDataFrame([("d1", day, Decimal(70), Decimal(70), None, "12300000000")],
                                     "key string, deposit_date date, amount decimal(18,2), counted_amount decimal(18,2), memo string, reference string")
    batches = [(1, "4500000000000", day, Decimal(70)), (2, "4500000000000", day, Decimal(90)), (3, None, day, Decimal(70))]
    frame = spark.createDataFrame([(*b, Decimal(0)) for b in batches],
                                  "batch_id long, trace_number string, paid_date date, paid_total decimal(18,2), adjustment_total decimal(18,2)")
    assert [(r["key"], r["batch_id"], r["tier"]) for r in eob_waterfall_match(deposits, frame).collect()] == [("d1", 1, 2)]
