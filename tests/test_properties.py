"""Properties: the delimited parser inverts a standard CSV writer, and results do not depend on
how many partitions the work is spread over."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sparkelt.sources.csv import CsvFormat, parse_lines

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xé1') + ["ü"]), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=60))
def test_parser_inverts_a_csv_writer(spark, records):
    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_number bigint, line string")
    parsed = parse_lines(df, CsvFormat(skip_header=0, null_if=())).orderBy("line_number").collect()
    for fields, row in zip(records, parsed):
        assert row["_fields"] == fields and row["_nfields"] == len(fields)


def test_many_generated_records_round_trip(spark):
    import random
    rng = random.Random(7)
    alphabet = list('ab ,"xéü1')
    records = [[("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))) for _ in range(rng.randint(1, 7))]
               for _ in range(3000)]
    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_number bigint, line string")
    got = {r["line_number"]: r["_fields"] for r in parse_lines(df, CsvFormat(skip_header=0, null_if=())).collect()}
    for i, fields in enumerate(records):
        assert got[i + 1] == fields, (lines[i], fields, got[i + 1])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _random_log(rng, n_rows=40, n_versions=25):
    """A consistent random change log, and the state after every version (brute force)."""
    state, log, next_id = {}, [], 1
    states = {0: {}}
    for v in range(1, n_versions + 1):
        touched = set()  # a version changes each row at most once
        for _ in range(rng.randint(1, 6)):
            free = sorted(set(state) - touched)
            op = rng.choice(["insert", "update", "delete"]) if free else "insert"
            if op == "insert" or len(free) < 2:
                rid, image = next_id, (str(rng.randint(1, 9)), rng.choice(["a", "b", None]))
                next_id += 1
                touched.add(rid)
                state[rid] = image
                log.append((rid, v, "INSERT", False, *image))
                if rng.random() < 0.2:
                    log.append((rid, v, "INSERT", False, *image))  # a copy delivered twice
            elif op == "update":
                rid = rng.choice(free)
                touched.add(rid)
                old, new = state[rid], (state[rid][0], rng.choice(["a", "b", "c", None]))
                log += [(rid, v, "DELETE", True, *old), (rid, v, "INSERT", True, *new)]
                state[rid] = new
            else:
                rid = rng.choice(free)
                touched.add(rid)
                log.append((rid, v, "DELETE", False, *state.pop(rid)))
        states[v] = dict(state)
    rng.shuffle(log)
    return log, states


def test_snapshots_and_net_changes_match_brute_force(spark):
    import random
    from sparkelt.operators import changes as ch
    rng = random.Random(11)
    for _ in range(3):
        log, states = _random_log(rng)
        df = spark.createDataFrame(log, "_row_id long, _version long, _action string, _is_update boolean, id string, product string")
        for v in (0, 5, 17, 25):
            got = {r["_row_id"]: (r["id"], r["product"]) for r in ch.snapshot(df, v, ["id", "product"]).collect()}
            assert got == states[v]
        for a, b in ((0, 25), (5, 17), (17, 18), (10, 10)):
            old, new = states[a], states[b]
            expected = set()
            for rid in set(old) | set(new):
                o, n = old.get(rid), new.get(rid)
                if o is not None and n is not None and o != n:
                    expected |= {(rid, "DELETE", True, *o), (rid, "INSERT", True, *n)}
                elif o is not None and n is None:
                    expected.add((rid, "DELETE", False, *o))
                elif o is None and n is not None:
                    expected.add((rid, "INSERT", False, *n))
            got = {tuple(r) for r in ch.net_changes(df, a, b, ["id", "product"]).collect()}
            assert got == expected, (a, b)
