import datetime as dt
import itertools
import random

from skylane.streaming.episodes import episode_merger, read_disruption_episodes

SCHEMA = "leg_id long, origin_airport_id long, loaded_at timestamp, cancelled double"


def expected(messages):
    latest = {}
    for leg, _, at, cancelled in sorted(set(messages), key=lambda m: m[2]):
        latest[leg] = cancelled
    episodes = []
    struck = sorted({(airport, at, leg) for leg, airport, at, cancelled in messages if cancelled == 1})
    for airport, at, leg in struck:
        if not episodes or episodes[-1][0] != airport or at - episodes[-1][2] > dt.timedelta(hours=2):
            episodes.append([airport, at, at, set()])
        episodes[-1][2] = at
        episodes[-1][3].add(leg)
    return [(a, s, e, len(legs), sum(latest[leg] == 0 for leg in legs)) for a, s, e, legs in episodes]


def stored(spark, table, batches):
    merge = episode_merger(str(table), buckets=4)
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # replayed after a stop
            merge(spark.createDataFrame(rows, SCHEMA), epoch)
    return sorted(tuple(r) for r in read_disruption_episodes(spark, str(table)).collect())


def test_a_late_message_joins_two_episodes(spark, tmp_path):
    at = lambda hour, minute=0: dt.datetime(2022, 7, 1) + dt.timedelta(hours=hour, minutes=minute)
    first = [(1, 7, at(20), 1.0), (2, 7, at(23), 1.0), (2, 7, at(23), 1.0), (3, 7, at(25), 1.0), (4, 7, at(27, 1), 1.0), (5, 8, at(21), 1.0)]
    assert stored(spark, tmp_path / "a", [first]) == expected(first) == [
        (7, at(20), at(20), 1, 0), (7, at(23), at(25), 2, 0), (7, at(27, 1), at(27, 1), 1, 0), (8, at(21), at(21), 1, 0)
    ]
    late = [(6, 7, at(21, 30), 1.0), (3, 7, at(40), 0.0), (1, 7, at(19), 0.0), (5, 8, at(60), None)]
    assert stored(spark, tmp_path / "b", [first, late]) == expected(first + late) == [
        (7, at(20), at(25), 4, 1), (7, at(27, 1), at(27, 1), 1, 0), (8, at(21), at(21), 1, 0)
    ]


def test_episodes_depend_only_on_the_messages(spark, tmp_path):
    rnd = random.Random(2)
    messages = [
        (rnd.randrange(60), rnd.randrange(2), dt.datetime(2022, 7, 1) + dt.timedelta(minutes=i * 31), rnd.choice([0.0, 1.0, 1.0, None]))
        for i in rnd.sample(range(200), 150)
    ]
    batches = [messages[i::3] + messages[:5] for i in range(3)]
    for n, order in enumerate(itertools.islice(itertools.permutations(batches), 0, 6, 3)):
        assert stored(spark, tmp_path / str(n), order) == expected(messages)
