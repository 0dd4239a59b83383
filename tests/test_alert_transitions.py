"""Alert transitions on a hand-checked sequence of daily alert states."""

import datetime

from stormcell.operators.alerts import alert_transitions


def test_raised_and_cleared_days(spark):
    d = [datetime.date(2021, 5, i) for i in range(1, 7)]
    rows = [
        # location 1: safe, alert, alert, safe, alert
        (1, d[0], False, 0, None, None), (1, d[1], True, 2, 12.5, "KTLX"), (1, d[2], True, 1, 40.0, "KINX"),
        (1, d[3], False, 0, None, None), (1, d[5], True, 1, 3.0, "KTLX"),
        # location 2: alert on its first day, then never reported again
        (2, d[2], True, 1, 99.9, "KFDR"),
        # location 3: always safe
        (3, d[0], False, 0, None, None), (3, d[1], False, 0, None, None),
    ]
    alerts = spark.createDataFrame(rows, "location_id long, day date, alert boolean, stations_in_range long, "
                                         "closest_km double, nearest_sensor string")
    got = sorted((r["location_id"], r["day"], r["previous_day"], r["change"])
                 for r in alert_transitions(alerts).collect())
    assert got == [
        (1, d[1], d[0], "raised"),
        (1, d[3], d[2], "cleared"),
        (1, d[5], d[3], "raised"),
        (2, d[2], None, "raised"),
    ]


def test_tables_give_changes(spark, sf001):
    from stormcell.plans import alerts
    changes = alerts.alert_transitions(spark, sf001)
    assert changes.filter("change = 'raised'").count() > 0
    assert changes.filter("change = 'cleared'").count() > 0
