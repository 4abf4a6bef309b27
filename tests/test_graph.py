"""Connected components and supplier clusters against a union-find."""

import unicodedata

import pandas as pd

from civicledger.operators.graph import connected_components
from civicledger.plans import spending, suppliers


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_chain_star_and_pair(spark):
    # A long chain (many propagation steps), a star and a separate pair.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += [("s0", f"s{i}") for i in range(1, 30)]
    edges += [("p1", "p2"), ("p2", "p1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = union_find(edges)
    assert got == expected


def _normalize(name):
    s = " ".join(part for part in name.strip(" ").split(" ") if part != "") if name.strip(" ") else ""
    s = unicodedata.normalize("NFD", s.upper())
    s = "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))
    return s.translate(str.maketrans("", "", "./-"))


def test_supplier_clusters_match_union_find(spark, odd):
    pdf = pd.read_parquet(f"{odd}/claim_batches.parquet", columns=["cnpjCpfFornecedor", "nomeFornecedor"])
    pdf = pdf.dropna()
    pdf = pdf[pdf.cnpjCpfFornecedor != ""].drop_duplicates()
    edges = [("0" + t, "1" + _normalize(n)) for t, n in pdf.itertuples(index=False)]
    comp = union_find(edges)
    expected = {}
    for node, root in comp.items():
        if node.startswith("0"):
            expected[node[1:]] = root[1:]
    sizes = pd.Series(expected).value_counts().to_dict()
    got = {r["supplier_tax_id"]: (r["cluster_id"], r["cluster_size"]) for r in suppliers.supplier_identity_clusters(spark, odd).collect()}
    assert got == {t: (c, sizes[c]) for t, c in expected.items()}


def test_party_state_matrix_cells_sum_to_matched_total(spark, small):
    matrix = spending.party_state_matrix(spark, small)
    cells = [v for r in matrix.collect() for k, v in r.asDict().items() if k != "party_initials" and v is not None]
    rollup = spending.spend_rollup(spark, small).where("level = 3").first()
    assert sum(cells) == rollup["total_amount"]
