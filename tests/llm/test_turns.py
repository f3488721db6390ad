"""Repaired conversations against the cheapest of all edits."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forklens.llm import turns


def cheapest_edits(initials, faults):
    """Least (cost, edits), worked out from the end for every expectation."""
    best = None
    for i in range(len(initials), -1, -1):
        here = {}
        for state in range(4):
            options = [(0, "")] if i == len(initials) and state in turns.COMPLETE else []
            if i < len(initials):
                late = faults[i] == "t"
                options.append((best[state][0] + 3, "D" + best[state][1]))
                if faults[i] not in "bd":
                    given_role = best[turns.FOLLOWS[state, turns.NEEDED[state]]]
                    options.append((given_role[0] + 2 + late, "R" + given_role[1]))
                    if (state, initials[i]) in turns.FOLLOWS:
                        kept = best[turns.FOLLOWS[state, initials[i]]]
                        options.append((kept[0] + late, "K" + kept[1]))
            here[state] = min(options, default=(10**9, ""))
        for _ in range(3):  # a few inserted turns lead from any expectation to any other
            for state in range(4):
                after = here[turns.FOLLOWS[state, turns.NEEDED[state]]]
                here[state] = min(here[state], (after[0] + 2, "I" + after[1]))
        best = here
    return best[turns.BEGIN]


rows_of_turns = st.lists(st.tuples(st.sampled_from("uuuaaasx "), st.sampled_from("-----tbd")), min_size=1, max_size=14)


@settings(max_examples=300, deadline=None)
@given(rows_of_turns, st.integers(1, 14))
def test_pieces_give_the_cheapest_edits(rows, size):
    initials, faults = ("".join(x) for x in zip(*rows, strict=True))
    cuts = range(0, len(rows), size)
    pieces = [turns.ways(initials[c : c + size], faults[c : c + size], c == 0, c + size >= len(rows)) for c in cuts]
    taken = [found[i] for found, i in zip(pieces, turns.cheapest(pieces), strict=True)]
    assert (sum(w["cost"] for w in taken), "".join(w["edits"] for w in taken)) == cheapest_edits(initials, faults)


@pytest.mark.parametrize("piece", [2, 64])
def test_repair_of_made_up_conversations(spark, monkeypatch, piece):
    monkeypatch.setattr(turns, "PIECE", piece)
    # Made-up turns, deliberately damaged.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "Bye"),
        (2, None, "user", " \n"), (2, 3, None, "Who?"), (None, 1, "assistant", "Yes."), (3, 1, "user", None),
    ]
    given_rows = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in turns.summaries(turns.repair(given_rows)).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 6, "KKKDD", digest("system:Be brief.", "user:Hello?", "assistant:Hi.")),
        2: (0, 1, 0, 0, 1, 6, "DD", digest()),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes.")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
    }
    assert turns.summaries(turns.repair(given_rows.limit(0))).count() == 0
