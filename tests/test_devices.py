"""Test the device network jobs against a brute-force reference implementation."""

from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics.devices import (
    DeviceNetwork,
    device_rings,
    fraud_distance,
    fraud_risk_spread,
)
from tallyhouse.files import Folder
from tallyhouse.operators import graphs
from tallyhouse.operators.cleaning import clean
from tallyhouse.scratch import materialize_measured, get_checkpoint_dir
from tests.compare import assert_same_rows, run_named_statement
from tests.rows import raw
from tests.side_by_side import start_cases


class Network:
    def __init__(self, clean_rows):
        rows = [row for row in clean_rows if row.account_id is not None]
        self.rows = Counter(row.account_id for row in rows)
        self.frauds = Counter(row.account_id for row in rows if row.fraud_flag)
        self.devices = defaultdict(set)
        self.users = defaultdict(set)
        for row in rows:
            if row.device_id not in (None, "UNKNOWN"):
                self.devices[row.account_id].add(row.device_id)
                self.users[row.device_id].add(row.account_id)

    def hops_from(self, start):
        hops, queue = {start: 0}, [start]
        for account in queue:
            for neighbor in (
                user for device in self.devices[account] for user in self.users[device]
            ):
                if neighbor not in hops:
                    hops[neighbor] = hops[account] + 1
                    queue.append(neighbor)
        return hops

    def rings(self):
        for account in self.rows:
            ring = self.hops_from(account)
            yield account, min(ring), len(ring), sum(
                self.frauds[member] for member in ring
            )

    def distances(self):
        for account in self.rows:
            fraud_sources = [
                (hops, other)
                for other, hops in self.hops_from(account).items()
                if self.frauds[other]
            ]
            yield account, *min(fraud_sources, default=(None, None))

    def risks(self):
        prior = risk = {
            a: (self.frauds[a] + 1) / (count + 100) for a, count in self.rows.items()
        }
        for _ in range(50):
            device_risk = {
                device: fmean(map(risk.get, users))
                for device, users in self.users.items()
            }
            risk = {
                a: (
                    prior[a]
                    + fmean([device_risk[d] for d in self.devices[a]] or [prior[a]])
                )
                / 2
                for a in prior
            }
        return [(account, prior[account], risk[account]) for account in prior]


@pytest.fixture(scope="module")
def network_results(request, spark, datasets):
    def run_case(job, brute_force, dataset):
        return datasets[dataset].run(spark, job)

    yield from start_cases(request, run_case)


@pytest.mark.parametrize("dataset", ["usual", "awkward"])
@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (device_rings, Network.rings),
        (fraud_distance, Network.distances),
        (fraud_risk_spread, Network.risks),
    ],
)
def test_job_matches_brute_force(
    request, network_results, datasets, job, brute_force, dataset
):
    expected = brute_force(
        Network(run_named_statement("clean_transactions", datasets[dataset].folder))
    )
    assert_same_rows(
        network_results[request.node.name].result(), expected, tolerance=5e-4
    )


def test_long_chain_with_fraud_at_both_ends(spark, monkeypatch):
    def materialize_spy(*args):
        saved_df, metric = materialize_measured(*args)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in saved_df.inputFiles())
        )
        scratch_counts.append(
            len(Folder(spark, get_checkpoint_dir(spark)).sizes("tallyhouse/scratch"))
        )
        return saved_df, metric

    row_counts, scratch_counts = [], []
    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    accounts = [f"A{n:03}" for n in range(301)]
    edges = (
        {
            "account_id": account,
            "device_id": f"D{n + offset}",
            "fraud_flag": n in (0, 300),
        }
        for n, account in enumerate(accounts)
        for offset in (0, 1)
    )
    network = DeviceNetwork(clean(raw(spark, *edges)))
    nearest_fraud = [
        (a, *min((n, "A000"), (300 - n, "A300"))) for n, a in enumerate(accounts)
    ]
    assert_same_rows(network.distances_to_fraud(), nearest_fraud)
    assert row_counts == sorted(set(row_counts), reverse=True)
    assert max(scratch_counts) - scratch_counts[0] < len(row_counts) / 5
    row_counts.clear()
    assert_same_rows(
        network.rings(), [(account, "A000", 301, 4) for account in accounts]
    )
    assert len(row_counts) < 15
