"""Edit distance of two texts up to a limit, a whole column of the table at a time."""


#: Characters after which a comparison is given up if it already takes too many edits.
STEPS = 16


def _common(one: str, two: str) -> int:
    """How many characters both texts begin with, by halving."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _same_places(one: str, two: str, most: int) -> bool:
    """Whether replacing words by those at the same places takes at most ``most`` edits."""
    one, two = one.split(" "), two.split(" ")
    return len(one) == len(two) and sum(max(len(x), len(y)) for x, y in zip(one, two) if x != y) <= most


def _letters_apart(one: str, two: str) -> int:
    """The fewest edits that give both texts the same letters in any order."""
    apart = [one.count(letter) - two.count(letter) for letter in set(one + two)]
    return max(sum(n for n in apart if n > 0), -sum(n for n in apart if n < 0))


def within(one: str, two: str, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced characters turn ``one`` into ``two``.

    Common beginnings and ends cost nothing and go first.  Few replaced words, or too many
    different letters, settle it as well.  Else the table of distances is filled: a column is two
    integers with one bit for each character, where the distance is one more than in the row
    above, and where it is one less (Myers' bit vectors).
    """
    if abs(len(one) - len(two)) > most:
        return False
    same = _common(one, two)
    one, two = one[same:], two[same:]
    same = _common(one[::-1], two[::-1])
    one, two = one[:len(one) - same], two[:len(two) - same]
    if len(one) < len(two):
        one, two = two, one
    if len(one) <= most or _same_places(one, two, most):
        return True
    if _letters_apart(one, two) > most:
        return False
    places, bit = {}, 1
    for letter in one:
        places[letter] = places.get(letter, 0) | bit
        bit <<= 1
    every, more, less, further = bit - 1, bit - 1, 0, len(one) - len(two)
    for start in range(0, len(two), STEPS):
        for letter in two[start:start + STEPS]:
            equal = places.get(letter, 0)
            level = ((((equal & more) + more) ^ more) | equal) & every
            up, down = (less | (every ^ (level | more))) << 1 | 1, (more & level) << 1
            equal |= less
            more, less = (down | (every ^ ((equal | up) & every))) & every, up & equal
        # Distances never shrink along the diagonal that ends at both texts' ends.
        column = min(start + STEPS, len(two))
        rows = (1 << column + further) - 1
        if column + (more & rows).bit_count() - (less & rows).bit_count() > most:
            return False
    return True
