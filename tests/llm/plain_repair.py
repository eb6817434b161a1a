"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

import hashlib
import re
from functools import cache
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"


def find_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.rstrip(WHITE_SPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def enumerate_repairs(rows, faults, max_inserts):
    """Yield every edit script with at most ``max_inserts`` inserts, valid or not, as (cost, audit, turns)."""
    if not rows:
        yield 0, "", ()
    steps = [
        (3, "I", ((role, ""),), 0) for role in ("user", "assistant") if max_inserts
    ]
    if rows:
        (_, role, text), penalty = rows[0], 3 * (faults[0] == "truncated")
        steps.append((4, "D", (), 1))
        if faults[0] in (None, "truncated"):
            steps.append((penalty, "K", ((role, text),), 1))
            steps += [
                (3 + penalty, "R", ((new_role, text),), 1)
                for new_role in ("user", "assistant")
            ]
    for edit_cost, edit, emitted, consumed in steps:
        for cost, audit, turns in enumerate_repairs(
            rows[consumed:], faults[consumed:], max_inserts - (edit == "I")
        ):
            yield edit_cost + cost, edit + audit, emitted + turns


def is_valid_sequence(turns):
    return re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in turns))


def brute_force_repair(rows, faults):
    return min(
        repair
        for repair in enumerate_repairs(rows, faults, 3)
        if is_valid_sequence(repair[2])
    )


def tabulated_repair(rows, faults):
    """Find the minimum-cost repair by dynamic programming over suffixes, for conversations too long to brute-force."""

    @cache
    def repair_suffix(index, last_role, inserts_left):
        next_role = "assistant" if last_role == "u" else "user"
        steps = (
            [(3, "I", ((next_role, ""),), (index, next_role[0], inserts_left - 1))]
            if inserts_left
            else []
        )
        if index < len(rows):
            (_, role, text), penalty = rows[index], 3 * (faults[index] == "truncated")
            steps.append((4, "D", (), (index + 1, last_role, 2)))
            if faults[index] in (None, "truncated"):
                steps.append(
                    (
                        3 + penalty,
                        "R",
                        ((next_role, text),),
                        (index + 1, next_role[0], 2),
                    )
                )
                if role[:1] == next_role[0] or (role[:1], last_role) == ("s", ""):
                    steps.append(
                        (penalty, "K", ((role, text),), (index + 1, role[0], 2))
                    )
        repairs = [(0, "", ())] if index == len(rows) and last_role in ("", "a") else []
        for edit_cost, edit, emitted, next_state in steps:
            if suffix := repair_suffix(*next_state):
                repairs.append(
                    (edit_cost + suffix[0], edit + suffix[1], emitted + suffix[2])
                )
        return min(repairs, default=None)

    for index in reversed(range(len(rows))):
        repair_suffix(index, "", 2)
    return repair_suffix(0, "", 2)


def reference_report(rows, repair_fn=tabulated_repair):
    """Return the gap, fault and invalid-transition counts, cost, audit and digest for rows of (turn, role, text)."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in rows),
        key=lambda r: (r[0] is not None, *r),
    )
    faults = find_faults(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, turns = repair_fn(rows, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )
