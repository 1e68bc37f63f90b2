"""Fault injection that simulates executor loss in a local session."""

import random
import threading
from contextlib import contextmanager

from py4j.protocol import Py4JError

POLL_INTERVAL_SECONDS = 0.02


@contextmanager
def losing_shuffle_output(spark):
    """Unregister one map output of each new shuffle shortly after it completes. Yield the affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = tracker.shuffleStatuses()
    rng = random.Random(1)
    affected_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids():
        return set(map(int, statuses.keys().mkString(" ").split()))

    def drop_map_outputs(ignored_ids):
        while not stop_event.wait(POLL_INTERVAL_SECONDS):
            for shuffle_id in get_shuffle_ids() - ignored_ids - affected_ids:
                try:
                    status = statuses.apply(shuffle_id)
                    map_statuses = status.mapStatuses()
                    if 0 < status.numAvailableMapOutputs() == len(map_statuses):
                        map_index = rng.randrange(len(map_statuses))
                        tracker.unregisterMapOutput(
                            shuffle_id, map_index, map_statuses[map_index].location()
                        )
                        affected_ids.add(shuffle_id)
                except Py4JError:
                    # Spark's ContextCleaner removed the shuffle after it was listed.
                    ignored_ids.add(shuffle_id)

    thread = threading.Thread(target=drop_map_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()
