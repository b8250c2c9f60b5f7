"""Plain-Python statements of the audit rules, used as brute-force checks of
the Spark jobs on small tables."""

from __future__ import annotations

import re

LIFE = re.compile(r"(?:ca\.|fl\.)?([0-9.]{4}|\?)-?([0-9.]{4}|\?)?")
NOISE = re.compile(r"[0-9,\-.?()]")
LIMIT = 0.15


def strip(s):
    return None if s is None else s.strip()


def clean_heading(s):
    return None if s is None else NOISE.sub("", s).strip()


def life_dates(s):
    if s is None:
        return None, None
    m = LIFE.search(s)
    if not m:
        return None, None
    return m.group(1), m.group(2) or ""


def date_conflict(a, b):
    a, b = a.replace("?", ""), b.replace("?", "")
    if a == "" or b == "" or a.startswith("0") or b.startswith("0"):
        return False
    if "." in a or "." in b:
        return any(a[i] != "." and b[i] != "." and a[i] != b[i] for i in range(min(len(a), len(b))))
    return a != b


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def rel(a, b):
    if a is None or b is None or len(a) == 0:
        return None
    return levenshtein(a, b) / len(a)


def cut(x):
    return x.split(",")[0].strip()


def min_pair(a, b):
    vals = [levenshtein(cut(x), cut(y)) / len(cut(x)) for x in a for y in b if len(cut(x)) > 0]
    return min(vals) if vals else None


INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def numbers_overlap(a, b):
    if not a or not b:
        return False
    if not all(x is not None and INT.match(x) for x in list(a) + list(b)):
        return False
    return any(int(x) == int(y) for x in a for y in b)


def packed_first(p, code):
    if p is None:
        return None
    m = re.search(r"\$\$" + code + r" ([^$]+)", p)
    if not m:
        return None
    v = re.sub(r"[,\s]+$", "", m.group(1))
    return v or None


def packed_all(p, pattern):
    return [] if p is None else re.findall(pattern, p)


def corp_pair(p):
    m = re.match(r"^\$\$a ([^$]+)\$\$b ([^$]+)$", p or "")
    return [m.group(1), m.group(2)] if m else []


def record_id(cf):
    vals = [f["value"] for f in cf if f["tag"] == "001"]
    if not vals:
        return None
    return None if vals[0] is None else vals[0].replace("(IDREF)", "").strip()


def first_sub(df, tag, code):
    fields = [f for f in df if f["tag"] == tag]
    if not fields:
        return None
    subs = [s["value"] for s in (fields[0]["subfield"] or []) if s["code"] == code]
    return subs[0] if subs else None


def field_values(df, tag, code):
    fields = [f for f in df if f["tag"] == tag]
    if not fields:
        return None
    out = []
    for f in fields:
        vals = [s["value"] for s in (f["subfield"] or []) if s["code"] == code]
        out.extend(vals if vals else [""])
    return out


def gather(*lists):
    out = []
    for x in lists:
        if x is not None:
            out.extend(x)
    return out


KINDS = {"local-persons.tsv": "person", "local-corporates.tsv": "corporate", "local-meetings.tsv": "meeting"}


def registry_index(records):
    """id -> extract of the first record (file_name, record_no) with that id."""
    best = {}
    for r in sorted(records, key=lambda r: (r["file_name"], r["record_no"])):
        rid = record_id(r["controlfield"])
        if rid is None or not any(f["tag"] == "001" for f in r["controlfield"]):
            continue
        if rid in best:
            continue
        d = r["datafield"]
        best[rid] = {
            "record_no": r["record_no"],
            **{f"{c}100": first_sub(d, "100", c) for c in "abcd"},
            "places": gather(field_values(d, "111", "c"), field_values(d, "411", "c")),
            "numbers": gather(field_values(d, "111", "n"), field_values(d, "411", "n")),
            "years": gather(field_values(d, "111", "d"), field_values(d, "411", "d")),
            "titles": gather(field_values(d, "110", "a"), field_values(d, "110", "b"),
                             field_values(d, "111", "a"), field_values(d, "411", "a")),
            "names": gather(field_values(d, "110", "a"), field_values(d, "110", "b")),
        }
    return best


def local_index(local):
    rows = sorted([r for r in local if r["id"] is not None], key=lambda r: (r["file_name"], r["line_no"]))
    out = {}
    for r in rows:
        rec = out.setdefault(r["id"], {"kind": None, "repo_id": None, "tag": None, "packed": None})
        for src, dst in (("repo_id", "repo_id"), ("tag", "tag"), ("subfields_content_for_tag2", "packed")):
            if rec[dst] is None and r[src] is not None:
                rec[dst] = r[src]
        if rec["kind"] is None and KINDS.get(r["file_name"]) is not None:
            rec["kind"] = KINDS[r["file_name"]]
    for rec in out.values():
        p = rec["packed"]
        for c in "abcd":
            rec[f"{c}100"] = packed_first(p, c) if rec["kind"] == "person" else None
        rec["titles"] = packed_all(p, r"\$\$a ([^$]+)")
        rec["places"] = packed_all(p, r"\$\$c ([^$^)]+)")
        rec["numbers"] = packed_all(p, r"\$\$n \(?([0-9]+)")
        rec["years"] = packed_all(p, r"\$\$d \(?([0-9]+)")
        rec["corp_pair"] = corp_pair(p)
    return out


def has_240(status, body):
    import json
    if status != 200:
        return None
    try:
        fields = json.loads(body)["record"]["datafield"]
    except Exception:
        return False
    if isinstance(fields, dict):
        fields = [fields]
    if not isinstance(fields, list):
        return False
    return any(isinstance(f, dict) and str(f.get("tag")) == "240" for f in fields)


def resolve(row, reg, loc, responses):
    """(verdict, distance, score, findings) of one in-scope report row."""
    sh, th = row["source_heading"], row["target_heading"]
    if not sh or not th:
        return "Erreur de validation", None, 0, ["Erreur de validation"]
    t = reg.get(row["target_id"]) if row["target_id"] is not None else None
    lo = loc.get(row["source_id"]) if row["source_id"] is not None else None
    kind = lo["kind"] if lo else None
    author = None
    if t is None and row["target_id"] in responses:
        status, body = responses[row["target_id"]]
        if status == 200 and has_240(status, body):
            author = "Cible de type auteur-titre"
        elif status != 200:
            author = f"Erreur de requête API IdRef. Code:{status}"
    # heading similarity, persons set
    la = lo["a100"] if lo else None
    ta = t["a100"] if t else None
    st = la if la else clean_heading(sh)
    tt = ta if ta else clean_heading(th)
    sim_d = rel(st, tt) if st and tt else None
    sim_label = None if sim_d is None else ("Vérifier forme principale" if sim_d > LIMIT else "OK (levenshtein)")
    # life dates
    ld = lo["d100"] if lo else None
    td = t["d100"] if t else None
    sb, sdd = life_dates(ld) if ld is not None and LIFE.search(ld) else life_dates(sh)
    tb, tdd = life_dates(td) if td is not None and LIFE.search(td) else life_dates(th)
    dates_label = None
    if sb is not None and tb is not None:
        dates_label = "Vérifier dates" if (date_conflict(sb, tb) or date_conflict(sdd, tdd)) else "OK (dates)"
    # meetings
    meeting = 0
    if kind == "meeting" and t is not None:
        mp = min_pair(lo["places"], t["places"]) if lo["places"] and t["places"] else None
        meeting += 10 if mp is not None and mp <= LIMIT else 0
        meeting += 10 if numbers_overlap(lo["numbers"], t["numbers"]) else 0
        meeting += 10 if numbers_overlap(lo["years"], t["years"]) else 0
        mt = min_pair(lo["titles"], t["titles"]) if lo["titles"] and t["titles"] else None
        meeting += 10 if mt is not None and mt <= LIMIT else 0
    meeting_label = None
    if kind == "meeting":
        meeting_label = f"OK (congrès score {meeting})" if meeting > 10 else (
            "Vérifier congrès" if meeting < 10 else None)
    corp_label, corp_d, corp_pts = None, None, 0
    if kind == "corporate" and t is not None and lo["corp_pair"] and t["names"]:
        corp_d = min_pair(lo["corp_pair"], t["names"])
        if corp_d is not None:
            corp_label = "OK (levenshtein)" if corp_d <= LIMIT else "Vérifier forme principale"
            corp_pts = 20 if corp_d <= LIMIT else 0
    score = meeting + corp_pts
    dist_ok = sim_d is not None and dates_label != "OK (dates)" and score <= 10
    labels = [author, sim_label if dist_ok else None, dates_label, meeting_label, corp_label]
    findings = [x for x in labels if x is not None]
    verdict = findings[0] if findings else None
    distance = sim_d if dist_ok else corp_d
    return verdict, distance, score, findings
