"""Row-by-row reference implementations in plain Python, used to verify the distributed operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta


def group_by_key(records: Iterable[tuple]) -> dict:
    """Group ``(seq, key, ts, *rest)`` records by key into ``(ts, seq, *rest)`` lists sorted by ``ts`` and ``seq``."""
    events_by_key = defaultdict(list)
    for seq, key, ts, *rest in sorted(
        records, key=lambda record: (record[2], record[0])
    ):
        events_by_key[key].append((ts, seq, *rest))
    return events_by_key


def rolling_cap(records: Iterable[tuple], limit: int, period: timedelta) -> list[tuple]:
    results = []
    for events in group_by_key(records).values():
        start, count = events[0][0], 0
        for ts, seq in events:
            if ts >= start + period:
                start, count = ts, 0
            count += 1
            results.append(
                (
                    seq,
                    start,
                    (
                        "accepted"
                        if count <= limit
                        else "warned" if count == limit + 1 else "dropped"
                    ),
                )
            )
    return sorted(results)


def detect_bursts(
    records: Iterable[tuple], window: timedelta, min_failures: int, on_repeat: bool
) -> list[tuple]:
    alerts = []
    for key, events in group_by_key(records).items():
        failure_times, deadlines = [], set()
        for ts, _, is_failure in [
            *events,
            (events[-1][0] + 2 * window + timedelta(days=1), 0, False),
        ]:
            for deadline in sorted(expiry for expiry in deadlines if expiry < ts):
                if len(failure_times) >= min_failures:
                    alerts.append(
                        (key, failure_times[0], failure_times[-1], len(failure_times))
                    )
                failure_times = []
                deadlines.remove(deadline)
            if is_failure:
                if bool(failure_times) == on_repeat:
                    deadlines.add(ts + window)
                failure_times.append(ts)
            else:
                failure_times = []
                deadlines = deadlines if on_repeat else set()
    return sorted(alerts)


def one_to_one(records: Iterable[tuple], timeout: timedelta) -> list[tuple]:
    """Match records one-to-one, returning ``(seq, matched seq or None)`` for each record buffered to await a match."""
    matches = {}
    for events in group_by_key(records).values():
        pending = None
        for ts, side, seq in sorted((ts, side, seq) for ts, seq, side in events):
            if pending and pending[1] != side and ts - pending[0] <= timeout:
                matches[pending[2]], pending = seq, None
            else:
                matches[seq], pending = None, (ts, side, seq)
    return sorted(matches.items())


def distances(memberships: Iterable[tuple], sources: Iterable[int]) -> list[tuple]:
    memberships = set(memberships)
    visited = {source: (0, source) for source in sources}
    frontier, hops = dict(visited), 0
    while frontier:
        hops += 1
        group_sources, reached = {}, {}
        for member, group in memberships:
            if member in frontier:
                group_sources[group] = min(
                    frontier[member][1], group_sources.get(group, frontier[member][1])
                )
        for member, group in memberships:
            if group in group_sources and member not in visited:
                reached[member] = min(
                    (hops, group_sources[group]),
                    reached.get(member, (hops, group_sources[group])),
                )
        visited |= reached
        frontier = reached
    return sorted(
        (member, *hops_and_source) for member, hops_and_source in visited.items()
    )


def clusters(memberships: Iterable[tuple]) -> list[tuple]:
    memberships, cluster_by_member = set(memberships), {}
    for root in sorted({member for member, _ in memberships}):
        if root not in cluster_by_member:
            members = distances(memberships, [root])
            cluster_by_member |= {
                member: (root, len(members)) for member, _, _ in members
            }
    return sorted((member, *cluster) for member, cluster in cluster_by_member.items())


def k_core(edges: Iterable[tuple], k: int) -> list[tuple]:
    edges = sorted(edges)
    while True:
        left_degrees, right_degrees = Counter(edge[0] for edge in edges), Counter(
            edge[1] for edge in edges
        )
        remaining_edges = [
            edge
            for edge in edges
            if left_degrees[edge[0]] >= k and right_degrees[edge[1]] >= k
        ]
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def conversion_probability(
    paths: Iterable[list], removed_channel: str | None = None
) -> float:
    """Compute the Markov chain conversion probability for paths of the form ``[None, *channels, converted]``.

    Probability mass is propagated until the unabsorbed remainder is negligible.
    """
    transition_counts = defaultdict(Counter)
    for path in paths:
        for source, target in zip(path, path[1:]):
            transition_counts[source][target] += 1
    state_probs, conversion_prob = {None: 1.0}, 0.0
    while sum(state_probs.values()) > 1e-15:
        next_probs = Counter()
        for source, mass in state_probs.items():
            for target, count in transition_counts[source].items():
                next_probs[target] += mass * count / transition_counts[source].total()
        conversion_prob += next_probs[True]
        state_probs = {
            state: mass
            for state, mass in next_probs.items()
            if state not in (True, False, removed_channel)
        }
    return conversion_prob
