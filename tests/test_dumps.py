import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

import brute
from chainmart import schemas
from chainmart.plans.loads import open_warehouse


def dump_brute(row):
    """The dump normaliser's rules, row by row."""
    t = {c: (row[c] or "").strip() for c in schemas.DUMP_VALUE_COLUMNS}
    name = os.path.basename(row["source_file"])
    coin = name.split("_", 1)[1].split("_transactions_", 1)[0].lower()
    return (
        row["source_file"], row["line_number"], brute.symbol(coin), None if row["hash"] is None else t["hash"],
        brute.int_rule(t["block_id"]),
        brute.int_rule(t["input_count"]), brute.int_rule(t["output_count"]), brute.chain_time(t["time"]),
        brute.number(t["output_total"], 8, 10**8), brute.number(t["output_total_usd"], 2),
        brute.number(t["fee_usd"], 2), t["is_coinbase"] == "1",
        None if t["size"] == "" else brute.int_rule(t["size"]),
    )


def test_dump_load_from_a_folder_equals_load_from_rows(spark, tiny):
    """The same rows give the same table, whether they come as files or as a table."""
    from chainmart.plans import loads

    folder = tempfile.mkdtemp(prefix="source-")
    rows = pq.read_table(f"{tiny}/tx_dump_rows.parquet").to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], {})[r["line_number"]] = r
    for rel, lines in by_file.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write("\t".join(schemas.DUMP_VALUE_COLUMNS) + "\n")
            for n in sorted(lines):
                values = ["" if lines[n][c] is None else lines[n][c] for c in schemas.DUMP_VALUE_COLUMNS]
                while values and values[-1] == "" and lines[n][schemas.DUMP_VALUE_COLUMNS[len(values) - 1]] is None:
                    values.pop()
                f.write("\t".join(values) + "\n")
    from_files = Counter(tuple(r)[:-2] for r in loads.load_dump_folder(spark, tiny, folder).collect())
    from_rows = Counter(tuple(r) for r in loads.dump_file_load(spark, tiny).collect())
    assert from_files == from_rows
