import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from chainmart.plans.loads import open_warehouse
from chainmart.sources import  seeds


def test_seed_csv_round_trip(spark, tiny):
    rows = pq.read_table(f"{tiny}/coin_registry.parquet").to_pylist()
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "coins.csv")
    with open(path, "w") as f:
        f.write("symbol,full_name,project_website\n")
        for r in rows:
            f.write(f"{r['symbol']},{r['full_name']},{r['project_website'] or ''}\n")
    got = sorted(tuple(r) for r in seeds.read_seed_csv(spark, path).collect())
    assert got == sorted((r["symbol"], r["full_name"], r["project_website"]) for r in rows)
