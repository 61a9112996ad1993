import random

from worklens.llm.edits import _letters_apart, _same_places, within


def distance(one: str, two: str) -> int:
    """The plain table of edit distances."""
    row = list(range(len(two) + 1))
    for i, x in enumerate(one, 1):
        new = [i]
        for j, y in enumerate(two, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_limits_are_kept_exactly():
    rng = random.Random(3)
    for _ in range(3000):
        one, two = ("".join(rng.choices("abé", k=rng.randrange(14))) for _ in range(2))
        if rng.random() < 0.5:
            at = rng.randrange(len(one) + 1)
            two = one[:at] + rng.choice(["", "x", "ab"]) + one[at + rng.randrange(3):]
        edits = distance(one, two)
        assert [within(one, two, most) for most in range(15)] == [edits <= most for most in range(15)]


def test_long_texts():
    rng = random.Random(5)
    text = "".join(rng.choices("abcdef ", k=20_000))
    changed = text[:5_000].replace("a", "") + "x" + text[5_000:]
    edits = text[:5_000].count("a") + 1
    assert within(text, changed, edits) and not within(text, text[::-1], 4_000)
    assert within(text, text, 0) and not within(text, "", 100)


def test_quick_looks_are_never_wrong():
    rng = random.Random(7)
    accepted = rejected = 0
    for _ in range(500):
        words = ["".join(rng.choices("abcé", k=rng.randrange(1, 5))) for _ in range(6)]
        other = [w if rng.random() < 0.6 else "".join(rng.choices("cdxé", k=rng.randrange(1, 5))) for w in words]
        one, two = " ".join(words), " ".join(other)
        edits = distance(one, two)
        assert _letters_apart(one, two) <= edits and not _same_places(one, two, edits - 1)
        accepted += _same_places(one, two, edits)
        rejected += _letters_apart(one, two) == edits
    assert accepted > 100 and rejected > 100
