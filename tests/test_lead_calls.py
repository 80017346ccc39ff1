"""The call list against a plain NumPy version of it."""

import os

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.lead_calls import KNOWN_BEFORE, run_lead_calls
from fitloom.sources.tables import table_path
from tests.conftest import data_root
from tests.test_models import ridge_newton


def clean(path):
    rows = pd.read_parquet(path)
    for c in rows.select_dtypes(exclude="number"):
        text = rows[c].map(lambda v: v.strip().lower().replace("\u2010", "-").replace("\u2011", "-") if isinstance(v, str) else None)
        rows[c] = text.map(lambda v: v or None)
    rows = rows.drop_duplicates()
    return rows[~rows.id.duplicated(keep=False)], rows[rows.id.duplicated(keep=False)]


def slots(rows, levels):
    blocks = [np.array([[v == level for level in levels[c]] for v in rows[c]], float) for c in KNOWN_BEFORE.categorical]
    return [*blocks, *(rows[[c]].to_numpy(float) for c in KNOWN_BEFORE.numeric)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ranks_and_reasons(spark, scratch, which):
    tables = [table_path(os.path.join(data_root(), which), name) for name in ("bank_contacts", "bank_leads")]
    targets = [f"{scratch}/calls", f"{scratch}/review"]
    found = {r.id: r for r in run_lead_calls(spark, *tables, *targets).collect()}

    contacts = clean(tables[0])[0].dropna(subset=[*KNOWN_BEFORE.numeric, "deposit"])
    single, conflicting = clean(tables[1])
    leads = single.dropna(subset=KNOWN_BEFORE.numeric)
    levels = {c: sorted(contacts[c].dropna().unique()) for c in KNOWN_BEFORE.categorical}
    known, new = slots(contacts, levels), slots(leads, levels)
    x = np.hstack(known)
    varies = x.std(axis=0) > 0
    weights = np.zeros(x.shape[1])
    weights[varies], bias = ridge_newton(x[:, varies], (contacts.deposit == "yes").to_numpy(float))
    probability = 1 / (1 + np.exp(-(np.hstack(new) @ weights + bias)))
    ends = np.cumsum([b.shape[1] for b in known])
    speaks = np.stack([(n - k.mean(axis=0)) @ weights[e - k.shape[1] : e] for n, k, e in zip(new, known, ends)], axis=1)

    assert found.keys() == set(leads.id) and len(found) == len(leads)
    ordered = sorted(found.values(), key=lambda r: r.call_rank)
    assert [r.call_rank for r in ordered] == list(range(1, len(found) + 1))
    assert ordered == sorted(ordered, key=lambda r: (-r.probability, r.id))
    for i, p, own in zip(leads.id, probability, speaks):
        assert found[i].probability == pytest.approx(p, abs=1e-4)
        named = [own[KNOWN_BEFORE.features.index(name)] for name in found[i].reasons]
        assert named == pytest.approx(sorted(own, reverse=True)[:3], abs=1e-3)

    review = spark.read.parquet(targets[1]).toPandas()
    assert sorted(review.id) == sorted([*conflicting.id, *single.id[~single.id.isin(leads.id)]])
    assert set(review.id[review.reason == "conflicting versions"]) == set(conflicting.id)
    for row in review[review.reason != "conflicting versions"].itertuples():
        assert row.reason == "missing " + ", ".join(c for c in KNOWN_BEFORE.numeric if pd.isna(getattr(row, c)))

    with pytest.raises(FileExistsError):
        run_lead_calls(spark, *tables, f"{scratch}/other", targets[1])
    assert not os.path.exists(f"{scratch}/other")
