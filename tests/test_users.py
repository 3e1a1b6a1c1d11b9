"""Registrations and edits against a one-command-at-a-time model."""

from leadspark.operators import users as user_ops
from leadspark.sources import tables as src

from . import models


def _normalize(email: str) -> str:
    if email.count("@") != 1:
        return email
    local, domain = email.lower().split("@")
    if domain in ("gmail.com", "googlemail.com"):
        return local.split("+")[0].replace(".", "") + "@gmail.com"
    if domain in ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com"):
        local = local.split("+")[0]
    elif domain == "yahoo.com":
        local = local.split("-")[0]
    return local + "@" + domain


def _errors(c: dict, mode: str) -> bool:
    required = mode == "create"
    bad = False
    if c["name"] is None:
        bad |= required
    else:
        bad |= not 1 <= len(models.js_trim(c["name"])) <= 100
    if c["email"] is None:
        bad |= required
    else:
        bad |= not models.valid_email(c["email"])
    if c["role"] is None:
        bad |= required
    else:
        bad |= c["role"] not in ("admin", "manager", "agent")
    return bad


def user_model(folder: str) -> dict:
    users = {u["id"]: dict(u) for u in models.rows(folder, "users")}
    cmds = ([dict(c, _kind="register") for c in models.rows(folder, "user_intake", True)]
            + [dict(c, _kind="patch") for c in models.rows(folder, "user_patches", True)])
    out = {}
    for c in sorted(cmds, key=lambda c: c["seq"]):
        actor = users.get(c["actor_id"]) if c["actor_id"] is not None else None
        kind = c["_kind"]
        email = _normalize(c["email"]) if c["email"] is not None else None
        if actor is None or actor.get("_new"):
            res = "unknown_user"
        elif not actor["is_active"]:
            res = "inactive"
        elif actor["role"] != "admin":
            res = "forbidden"
        elif _errors(c, "create" if kind == "register" else "patch"):
            res = "invalid"
        elif kind == "patch" and all(c[f] is None for f in ("name", "email", "role",
                                                            "is_active")):
            res = "empty"
        elif kind == "patch" and (c["user_id"] is None or c["user_id"] not in users
                                  or users[c["user_id"]].get("_new")):
            res = "not_found"
        elif email is not None and any(
                u["email"] == email and uid != (c.get("user_id") if kind == "patch" else None)
                for uid, u in users.items()):
            res = "taken"
        else:
            res = "created" if kind == "register" else "ok"
            if kind == "register":
                users[f"new-{c['seq']}"] = {"email": email, "role": c["role"],
                                            "is_active": True, "_new": True}
            else:
                u = users[c["user_id"]]
                for f in ("role", "is_active"):
                    if c[f] is not None:
                        u[f] = c[f]
                if email is not None:
                    u["email"] = email
        row = None
        if res == "ok":
            u = users[c["user_id"]]
            if c["name"] is not None:
                u["name"] = models.js_trim(c["name"])
            row = (u["name"], u["email"], u["role"], u["is_active"])
        out[c["seq"]] = (res, row)
    return out


def test_user_phase_matches_sequential_model(spark, sf001):
    t = src.Tables(spark, sf001)
    r = user_ops.user_phase(t.users, t.user_intake, t.user_patches)
    want = user_model(sf001)
    assert {row["seq"]: row["outcome"] for row in r.outcomes.collect()} == {s: o for s, (o, _) in want.items()}
    got = {row["seq"]: tuple(row)[-4:] for row in user_ops.patch_outcomes(r).where("outcome = 'ok'").collect()}
    assert got == {s: row for s, (_, row) in want.items() if row}
