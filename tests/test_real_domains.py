"""Web log, patch, social graph and viewing jobs against DuckDB statements and plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import patches, social, weblogs
from tessera.sources.tables import SCHEMAS, Tables
from tests.compare import assert_matches_sql


def test_visits_end_after_half_an_hour_and_malformed_lines_stay_as_they_are(spark):
    """Made-up log lines; a request exactly 30 minutes later still belongs to the visit."""
    def line(time, sent="5", client="c"):
        return f'{client} - - [{time}] "GET / HTTP/1.1" 200 {sent} "-" "Agent"'

    bad = ["", "no request", line("31/Jun/2015:10:00:00 +0000"), line("01/Jun/2015:10:00:00 +0000") + " ",
           line("01/Jun/2015:24:00:00 +0000"), line("01/Jun/2015:10:00:00 +0000").replace("Agent", 'A"b'), line("01/Jun/2015:10:00:00 +0000", "x")]
    good = [line("01/Jun/2015:01:30:00 +0200"), line("01/Jun/2015:00:00:00 +0000", "-"), line("01/Jun/2015:00:00:00 +0000"),
            line("01/Jun/2015:00:30:01 +0000"), line("01/Jun/2015:00:30:01 +0000", client="d")]
    requests, quarantine = weblogs.parse_requests(spark.createDataFrame([(t,) for t in bad + good], SCHEMAS["weblog"]))
    assert sorted(r.line for r in quarantine.collect()) == sorted(bad)
    got = sorted((r.client, str(r.visit_start), str(r.visit_end), r.requests, r.bytes) for r in weblogs.visits(requests).collect())
    assert got == [("c", "2015-05-31 23:30:00", "2015-06-01 00:00:00", 3, 10), ("c", "2015-06-01 00:30:01", "2015-06-01 00:30:01", 1, 5),
                   ("d", "2015-06-01 00:30:01", "2015-06-01 00:30:01", 1, 5)]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_influence_equals_the_exact_solution(spark, sf_dir, odd_dir, which):
    t = Tables(spark, sf_dir if which == "sf" else odd_dir)
    users = sorted({r.id for r in t.social_vertices.where("entity_type = 'user'").collect()})
    at = {user: i for i, user in enumerate(users)}
    links = {(at[r.src], at[r.dst]) for r in t.social_edges.where("linktype = 'follow'").collect()
             if r.src in at and r.dst in at and r.src != r.dst}
    n = len(users)
    step = np.zeros((n, n))
    for a, b in links:
        step[b, a] = 1
    out = step.sum(axis=0)
    step[:, out > 0] /= out[out > 0]
    step[:, out == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = social.influence(t.social_vertices, t.social_edges).collect()
    assert {r.id for r in got} == set(users)
    assert max(abs(r.influence / exact[at[r.id]] - 1) for r in got) < 5e-4
