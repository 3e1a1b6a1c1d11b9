"""Sequential one-command-at-a-time models of the order-dependent jobs.

They process commands in seq order with plain Python, exactly as the rules
read, and serve as the brute-force reference the Spark jobs are tested
against.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
STATUSES = ["new", "contacted", "qualified", "proposal", "negotiation", "won", "lost"]
SOURCES = ["website", "referral", "social", "email", "cold_call", "event", "other"]
JS_SPACE = ("\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000\ufeff")
EMAIL = re.compile(r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*"
                   r"@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}")


def rows(folder: str, name: str, dedupe: bool = False) -> list[dict]:
    out = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    if dedupe:
        seen, uniq = set(), []
        for r in sorted(out, key=lambda r: r["seq"]):
            if r["seq"] not in seen:
                seen.add(r["seq"])
                uniq.append(r)
        out = uniq
    return out


def js_trim(s: str) -> str:
    return s.strip(JS_SPACE)


def valid_email(s: str) -> bool:
    return bool(EMAIL.fullmatch(s)) and len(s.split("@")[0]) <= 64


def lead_errors(c: dict, mode: str) -> list[str]:
    errs = []
    name = c.get("name")
    if name is None:
        if mode == "create":
            errs.append("name")
    elif not 1 <= len(js_trim(name)) <= 100:
        errs.append("name")
    if c.get("email") is not None and not valid_email(c["email"]):
        errs.append("email")
    if c.get("phone") is not None and not 5 <= len(c["phone"]) <= 30:
        errs.append("phone")
    if c.get("source") is not None and c["source"] not in SOURCES:
        errs.append("source")
    if c.get("status") is not None and c["status"] not in STATUSES:
        errs.append("status")
    if c.get("notes") is not None and len(c["notes"]) > 2000:
        errs.append("notes")
    return errs


def assign_model(requests: list[int], users: list[dict], tracker: list[dict]) -> dict:
    """seq -> (agent_id, load_after), picking one request at a time."""
    trk = {t["agent_id"]: t for t in tracker}
    state = {}
    for u in users:
        if u["role"] == "agent" and u["is_active"]:
            t = trk.get(u["id"])
            load = t["lead_count"] if t and t["lead_count"] is not None else 0
            last = t["last_assigned_at"] if t and t["last_assigned_at"] else EPOCH
            state[u["id"]] = [load, (0, last, 0), u["id"]]
    out = {}
    for i, seq in enumerate(sorted(requests)):
        if not state:
            out[seq] = (None, None)
            continue
        pick = min(state.values(), key=lambda s: (s[0], s[1], s[2]))
        pick[0] += 1
        pick[1] = (1, EPOCH, i)
        out[seq] = (pick[2], pick[0])
    return out


def create_model(folder: str) -> dict:
    users = {u["id"]: u for u in rows(folder, "users")}
    created = []
    outcome = {}
    for c in rows(folder, "lead_intake", dedupe=True):
        u = users.get(c["actor_id"]) if c["actor_id"] is not None else None
        if u is None:
            outcome[c["seq"]] = "unknown_user"
        elif not u["is_active"]:
            outcome[c["seq"]] = "inactive"
        elif u["role"] not in ("admin", "manager"):
            outcome[c["seq"]] = "forbidden"
        elif lead_errors(c, "create"):
            outcome[c["seq"]] = "invalid"
        else:
            outcome[c["seq"]] = "created"
            created.append(c["seq"])
    picks = assign_model(created, list(users.values()), rows(folder, "agent_assignment_tracker"))
    return {"outcome": outcome, "picks": picks}


def patch_model(folder: str) -> dict:
    users = {u["id"]: u for u in rows(folder, "users")}
    leads = {ld["id"]: dict(ld) for ld in rows(folder, "leads")}
    tracker = {t["agent_id"]: t["lead_count"] for t in rows(folder, "agent_assignment_tracker")}
    fields = ["name", "email", "phone", "source", "status", "notes", "assigned_to"]
    out, changes = {}, []
    for p in rows(folder, "lead_patches", dedupe=True):
        u = users.get(p["actor_id"]) if p["actor_id"] is not None else None
        lead = leads.get(p["lead_id"]) if p["lead_id"] is not None else None
        if u is None:
            res = "unknown_user"
        elif not u["is_active"]:
            res = "inactive"
        elif lead_errors(p, "patch"):
            res = "invalid"
        elif lead is None:
            res = "not_found"
        else:
            kept = {f: p[f] for f in fields if p[f] is not None}
            if u["role"] == "agent":
                kept = {f: v for f, v in kept.items() if f in ("status", "notes")}
            if u["role"] == "agent" and lead["assigned_to"] != p["actor_id"]:
                res = "forbidden"
            elif "assigned_to" in kept and kept["assigned_to"] not in users:
                res = "unknown_owner"
            else:
                res = "ok"
                if "name" in kept:
                    kept["name"] = js_trim(kept["name"])
                if "status" in kept and kept["status"] != lead["status"]:
                    changes.append((p["seq"], "status", lead["status"], kept["status"]))
                if "assigned_to" in kept and kept["assigned_to"] != lead["assigned_to"]:
                    changes.append((p["seq"], "owner", lead["assigned_to"], kept["assigned_to"]))
                    old = lead["assigned_to"]
                    if old is not None and old in tracker:
                        tracker[old] = max(0, tracker[old] - 1)
                for f, v in kept.items():
                    if f != "email":
                        lead[f] = v
        out[p["seq"]] = (res, lead["name"] if res == "ok" else None,
                         lead["status"] if res == "ok" else None,
                         lead["assigned_to"] if res == "ok" else None)
    return {"outcomes": out, "changes": changes, "tracker": tracker}


def delete_model(folder: str) -> dict:
    users = {u["id"]: u for u in rows(folder, "users")}
    leads = {ld["id"]: ld for ld in rows(folder, "leads")}
    out = {}
    for d in rows(folder, "lead_deletes", dedupe=True):
        u = users.get(d["actor_id"]) if d["actor_id"] is not None else None
        if u is None:
            res = "unknown_user"
        elif not u["is_active"]:
            res = "inactive"
        elif u["role"] not in ("admin", "manager"):
            res = "forbidden"
        elif d["lead_id"] is None or d["lead_id"] not in leads:
            res = "not_found"
        else:
            res = "deleted"
            leads.pop(d["lead_id"])
        out[d["seq"]] = res
    return out


def quota_model(folder: str, api_limit: int = 200, auth_limit: int = 20) -> dict:
    window = dt.timedelta(minutes=15)
    state: dict = {}
    out = {}
    for r in rows(folder, "requests", dedupe=True):
        p = r["path"].split("?", 1)[0].lower()
        auth = p == "/api/auth" or p.startswith("/api/auth/")
        api = p == "/api" or p.startswith("/api/")
        limiter = None
        if api:
            for name, limit in (("api", api_limit), ("auth", auth_limit)):
                if name == "auth" and not auth:
                    break
                key = (name, r["client"])
                end, count = state.get(key, (None, 0))
                if end is None or r["ts"] >= end:
                    end, count = r["ts"] + window, 0
                count += 1
                state[key] = (end, count)
                if count > limit:
                    limiter = name
                    break
        out[r["seq"]] = (limiter is None, limiter)
    return out


def session_model(folder: str) -> set:
    users = {u["id"]: u for u in rows(folder, "users")}
    store = {}
    for t in rows(folder, "refresh_tokens"):
        store.setdefault(t["token"], []).append(
            (t["token"], t["user_id"], t["created_at"], t["expires_at"]))
    for e in rows(folder, "session_events", dedupe=True):
        u = users.get(e["actor_id"])
        if u is None or not u["is_active"]:
            continue
        if e["kind"] == "login":
            store.setdefault(e["token"], []).append(
                (e["token"], e["actor_id"], e["ts"], e["ts"] + dt.timedelta(days=7)))
        elif e["token"] is None:
            for tok in list(store):
                store[tok] = [s for s in store[tok] if s[1] != e["actor_id"]]
        else:
            store[e["token"]] = [s for s in store.get(e["token"], [])
                                 if s[1] != e["actor_id"]]
    return {s for v in store.values() for s in v}
