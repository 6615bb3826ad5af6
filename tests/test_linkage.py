import re

from loanlens.plans import linkage
from oracle import duckdb_rows


def _brute_force(sf_dir):
    _, cases = duckdb_rows(sf_dir, "SELECT member_id, member_contact_email, member_contact_phone, case_id FROM loan_cases")
    _, docs = duckdb_rows(sf_dir, "SELECT case_id, file_hash_sha256 FROM case_documents WHERE file_hash_sha256 IS NOT NULL")
    tokens = set()
    case_members = {}
    for member, email, phone, case in cases:
        case_members.setdefault(case, set()).add(member)
        if email is not None and email.strip().lower():
            tokens.add((member, "email", email.strip().lower()))
        if phone is not None:
            d = re.sub("[^0-9]", "", phone)
            if len(d) >= 10:
                tokens.add((member, "phone", d[-10:]))
    for case, h in docs:
        for m in case_members.get(case, ()):
            tokens.add((m, "file", h))
    holders = {}
    for m, k, t in tokens:
        holders.setdefault((k, t), set()).add(m)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    reasons = {}
    for (k, t), ms in holders.items():
        if len(ms) < 2:
            continue
        ms = sorted(ms)
        for m in ms:
            reasons.setdefault(m, set()).add(k)
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in reasons:
        groups.setdefault(find(m), []).append(m)
    out = {}
    for members in groups.values():
        gid = min(members)
        for m in members:
            out[m] = (gid, len(members), sorted(reasons[m]))
    return out


def test_linked_groups_match_union_find(spark, sf001):
    got = {r.member_id: (r.group_id, r.group_size, list(r.reasons))
           for r in linkage.linked_applicant_groups(spark, sf001).collect()}
    assert got == _brute_force(sf001)


def test_linked_groups_odd_rows(spark, odd_dir):
    got = {r.member_id: (r.group_id, r.group_size, list(r.reasons))
           for r in linkage.linked_applicant_groups(spark, odd_dir).collect()}
    expected = _brute_force(odd_dir)
    assert expected and got == expected


def test_transitive_chain_and_shared_token(spark):
    # made-up members: A-B share an e-mail, B-C a phone, C-D a file; E..J all share one file
    cases = spark.createDataFrame([
        ("c1", "A", " Mail@X.org ", None), ("c2", "B", "mail@x.org", "+1 (555) 000-1111"),
        ("c3", "C", None, "5550001111"), ("c4", "D", None, None), ("c5", "K", "solo@x.org", "123"),
    ] + [(f"h{i}", m, None, None) for i, m in enumerate("EFGHIJ")],
        "case_id string, member_id string, member_contact_email string, member_contact_phone string")
    docs = spark.createDataFrame([("c3", "f1"), ("c4", "f1")] + [(f"h{i}", "hot") for i in range(6)]
                                 + [("c5", None)], "case_id string, file_hash_sha256 string")
    got = {r.member_id: (r.group_id, r.group_size, list(r.reasons))
           for r in linkage.linked_groups(cases, docs).collect()}
    assert got["A"] == ("A", 4, ["email"])
    assert got["B"] == ("A", 4, ["email", "phone"])
    assert got["C"] == ("A", 4, ["file", "phone"])
    assert got["D"] == ("A", 4, ["file"])
    assert got["J"] == ("E", 6, ["file"])
    assert "K" not in got and len(got) == 10
