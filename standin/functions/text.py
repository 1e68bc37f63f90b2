"""SQL expressions for random codes, words, sentences and formatted strings."""

from __future__ import annotations

from standin.functions.draws import RandomStream
from standin.functions.sql import sql_call, literal

# Neutral filler words. None has more than nine letters, so one fits any column that gets a word
# (11 characters or more) and five fit any column that gets a phrase (51 or more).
WORDS = """
    able acorn active amber anchor apple arch autumn basket beacon birch blanket border branch bridge bright
    cabin candle canyon cedar circle cliff cloud copper corner cotton current daily delta desert eager early
    echo engine fabric falcon feather field forest fountain garden gentle glacier granite gravel harbor harvest hollow
    horizon island ivory journey kettle ladder lantern lemon level linen maple marble market meadow mirror modest
    morning narrow needle north ocean olive orchard outline paper pebble pencil pepper pillar planet pocket prairie
    quarry quiet rapid ribbon river rocket saddle season shadow shelter signal silver simple spring square station
    steady stone summer sunrise table temple thread thunder timber tower travel tunnel umbrella union upland valley
    velvet village violet voyage wagon walnut water willow window winter wonder yard yellow young zenith zephyr
""".split()

_LETTERS_PER_BIGINT = 7


def random_word(rng: RandomStream, capitalized: bool = False) -> str:
    """Return SQL for a random word from ``WORDS``."""
    vocabulary = " ".join(WORDS)
    return f"split({literal(vocabulary.title() if capitalized else vocabulary)}, ' ')[{rng.below(len(WORDS))}]"


def random_phrase(rng: RandomStream, min_words: int, max_words: int) -> str:
    """Return SQL for a phrase with a uniformly distributed word count and the first word capitalized."""
    word_count = rng.between(min_words, max_words)
    words = [random_word(rng.stream(i), capitalized=i == 0) for i in range(max_words)]
    words[min_words:] = [
        f"IF({word_count} > {i}, {words[i]}, NULL)" for i in range(min_words, max_words)
    ]
    return sql_call("concat_ws", ["' '", *words])


def random_sentence(rng: RandomStream, min_words: int, max_words: int) -> str:
    """Return SQL for a random phrase ending in a period."""
    return f"concat({random_phrase(rng, min_words, max_words)}, '.')"


def random_letters(rng: RandomStream, length: int, mixed_case: bool = False) -> str:
    """Return SQL for a string of random ASCII letters, uppercase unless ``mixed_case`` is set.

    Character codes are packed into bigints to avoid allocating a string per letter.
    """
    hex_chunks = []
    for start in range(0, length, _LETTERS_PER_BIGINT):
        byte_positions = range(min(_LETTERS_PER_BIGINT, length - start))
        low_bit_mask = sum(1 << 8 * i for i in byte_positions)
        offsets = " | ".join(
            f"shiftleft({rng.stream(start + i).below(26)}, {8 * i})"
            for i in byte_positions
        )
        char_codes = f"({offsets}) + {literal(ord('A') * low_bit_mask)}"
        if mixed_case:
            case_mask = literal((ord("a") - ord("A")) * low_bit_mask)
            char_codes += f" + ({rng.stream(f'case{start}').bits()} & {case_mask})"
        hex_chunks.append(f"hex({char_codes})")
    return f"CAST(unhex({sql_call('concat', hex_chunks)}) AS STRING)"


def _extract_hex_digits(bits: str, offset: int, num_digits: int) -> str:
    """Return SQL for ``num_digits`` hex digits of a bigint, skipping its lowest ``offset`` digits."""
    return f"lpad(hex(shiftrightunsigned({bits}, {4 * offset}) & {literal(16**num_digits - 1)}), {num_digits}, '0')"


def random_uuid4(rng: RandomStream) -> str:
    """Return SQL for a version 4 UUID. It embeds all bits of one hash, so it is unique per row number."""
    hash_bits = rng.bits()
    filler_bits = rng.stream("filler").bits()
    groups = [
        _extract_hex_digits(hash_bits, 8, 8),
        _extract_hex_digits(hash_bits, 4, 4),
        f"hex({rng.stream('version').between(0x4000, 0x4FFF)})",
        f"hex({rng.stream('variant').between(0x8000, 0xBFFF)})",
        f"concat({_extract_hex_digits(hash_bits, 0, 4)}, {_extract_hex_digits(filler_bits, 0, 8)})",
    ]
    return f"lower(concat_ws('-', {', '.join(groups)}))"


def random_unique_bytes(rng: RandomStream) -> str:
    """Return SQL for 16 random bytes that are unique per row number."""
    hex_chunks = (f"lpad(hex({rng.stream(i).bits()}), 16, '0')" for i in range(2))
    return f"unhex({sql_call('concat', hex_chunks)})"


def random_ipv4(rng: RandomStream) -> str:
    """Return SQL for a random IPv4 address below the multicast range."""
    octets = [rng.between(1, 223), *(rng.stream(i).below(256) for i in range(3))]
    return sql_call("concat_ws", ["'.'", *(f"string({octet})" for octet in octets)])


def random_json_object(rng: RandomStream) -> str:
    """Return SQL for a JSON object whose ``key`` is a random word and whose ``value`` is from 1 to 999."""
    number = rng.stream("value").between(1, 999)
    return f"""concat('{{"key": "', {random_word(rng)}, '", "value": ', string({number}), '}}')"""


def random_time_of_day(rng: RandomStream) -> str:
    """Return SQL for a random time of day formatted as ``HH:mm:00``."""
    hour, minute = (
        f"lpad(string({rng.stream(bound).below(bound)}), 2, '0')" for bound in (24, 60)
    )
    return f"concat({hour}, ':', {minute}, ':00')"
