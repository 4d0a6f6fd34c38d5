"""The command line creates a store, loads admissions and resolves, end to end."""

from __future__ import annotations

import csv
import json
import os
import subprocess
import sys

from helpers import VOCABULARY_ROWS

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, tmp_path):
    env = {**os.environ, "PYTHONPATH": REPO}
    env.setdefault("SPARK_LOCAL_DIRS", str(tmp_path))
    out = subprocess.run([sys.executable, "-m", "concord", "--master", "local[2]", *args],
                         capture_output=True, text=True, env=env, timeout=600,
                         cwd=str(tmp_path))
    assert out.returncode == 0, out.stderr[-2000:]
    return out.stdout.strip().splitlines()


def test_create_ingest_resolve(tmp_path, sf0001):
    vocab = tmp_path / "vocabulary.csv"
    with open(vocab, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["concept_code", "codesystem", "description"])
        for row in VOCABULARY_ROWS:
            w.writerow(["" if v is None else v for v in row])
    store = str(tmp_path / "store")
    created = json.loads(_run("create-store", "--store", store, "--vocabulary", str(vocab),
                              tmp_path=tmp_path)[-1])
    assert created["concepts"] == len(VOCABULARY_ROWS)
    loaded = json.loads(_run("ingest-admissions", "--store", store, "--apc",
                             f"{sf0001}/apc.parquet", tmp_path=tmp_path)[-1])
    assert loaded["appended"] > 0 and loaded["quarantined"] > 0
    shared = ["--shared-folder", str(tmp_path / "shared")]
    feeds = ["--store", store, "--tables", sf0001]
    loaded = json.loads(_run(*shared, "ingest-feeds", *feeds, tmp_path=tmp_path)[-1])
    assert loaded["appended"] > 0 and loaded["quarantined"] > 0
    totals = json.loads(_run(*shared, "reconcile", *feeds, "--out", str(tmp_path / "compared"),
                             tmp_path=tmp_path)[-1])
    assert len(totals) == 4 and not any(t["n_missing"] or t["n_unsupported"] for t in totals)
    released = json.loads(_run(*shared, "release", *feeds, "--out", str(tmp_path / "release"),
                               tmp_path=tmp_path)[-1])
    assert os.path.isdir(tmp_path / "release" / released["version"])
    _run("resolve", "--store", store, "--out", str(tmp_path / "resolved"), tmp_path=tmp_path)
    assert any(name.endswith(".parquet") for name in os.listdir(tmp_path / "resolved"))
    dropped = json.loads(_run("drop-store", "--store", store, tmp_path=tmp_path)[-1])["dropped"]
    assert {"concept", "participant", "loads", "quarantine"} <= set(dropped)
    _run("create-store", "--store", store, "--vocabulary", str(vocab), tmp_path=tmp_path)
