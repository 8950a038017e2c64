"""Events attributed by unit and day against a plain comparison of every unit with every event."""

import datetime as dt
import random
from collections import Counter

from loupe.operators.combine import attribute_events


def test_attribution_equals_comparing_all_rows(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 2, 20)
    moment = lambda days: start + dt.timedelta(seconds=rng.randrange(days * 86400))
    units = [(u, moment(10)) for u in range(30)] + [(None, moment(10)), (99, start)]
    events = [(rng.choice([0, 0, 0, rng.randrange(40)]), moment(30), rng.random()) for _ in range(3000)]  # unit 0 is very active
    for u, begins in units[:5]:  # on both edges of the horizon
        events += [(u, begins, 1.0), (u, begins + dt.timedelta(days=14), 2.0), (u, begins + dt.timedelta(days=14, microseconds=-1), 3.0)]
    events += events[:50] + [(None, start, 0.0), (3, None, 0.0)]
    expected = Counter()
    for u, begins in units:
        own = {e for e in events if u is not None and e[0] == u and e[1] and begins <= e[1] < begins + dt.timedelta(days=14)}
        expected.update([(u, begins, *e[1:]) for e in own] or [(u, begins, None, None)])
    found = attribute_events(spark.createDataFrame(units, "user_id long, first_date timestamp_ntz"),
                             spark.createDataFrame(events, "user_id long, event_ts timestamp_ntz, details double"),
                             "user_id", "first_date", "event_ts", 14)
    assert Counter(tuple(r) for r in found.select("user_id", "first_date", "event_ts", "details").collect()) == expected
