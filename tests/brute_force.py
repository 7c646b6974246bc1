"""Brute-force reference implementations of the iterative algorithms."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations


def find_connected_components(edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected components of a graph, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def compute_incidents(alerts: list[dict]) -> list[dict]:
    """Group alerts into incidents by comparing every pair of alerts."""

    def keys_match(a: dict, b: dict, *columns: str) -> bool:
        return all(
            a[column] is not None and a[column] == b[column] for column in columns
        )

    dated_alerts = {alert["alert_id"]: alert for alert in alerts if alert["run_date"]}
    edges = [
        (a["alert_id"], b["alert_id"])
        for a, b in combinations(dated_alerts.values(), 2)
        if (
            keys_match(a, b, "store", "maj_cat")
            and abs((a["run_date"] - b["run_date"]).days) <= 1
        )
        or keys_match(a, b, "gen_art_number", "run_date")
    ]
    return [
        {
            "alert_id": alert_id,
            "incident_id": min(members),
            "incident_size": len(members),
            "first_date": min(dated_alerts[member]["run_date"] for member in members),
            "last_date": max(dated_alerts[member]["run_date"] for member in members),
            "incident_lost_qty": sum(
                dated_alerts[member]["lost_qty"] or 0.0 for member in members
            ),
        }
        for members in find_connected_components(
            [*edges, *zip(dated_alerts, dated_alerts)]
        )
        for alert_id in members
    ]


def compute_greedy_transfers(balances: Iterable[dict]) -> list[dict]:
    """Return the greedy transfer plan for rows of `gen_art_number`, `rdc` and `balance`."""
    balances_by_article = defaultdict(dict)
    for row in balances:
        balances_by_article[row["gen_art_number"]][row["rdc"]] = row["balance"]
    plan = []
    for article, remaining in balances_by_article.items():
        step = 0
        while max(remaining.values()) > 0 > min(remaining.values()):
            sender = max(sorted(remaining), key=remaining.get)
            receiver = min(sorted(remaining), key=remaining.get)
            qty = min(remaining[sender], -remaining[receiver])
            remaining[sender] -= qty
            remaining[receiver] += qty
            step += 1
            plan.append(
                {
                    "gen_art_number": article,
                    "step": step,
                    "from_rdc": sender,
                    "to_rdc": receiver,
                    "qty": qty,
                }
            )
    return plan
