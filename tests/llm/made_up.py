"""Synthetic text data for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "no break spaces\x1cor\x85controls \x00 \x00\x00",
    "Ünïcödé ЖЁЛТЫЙ 漢字かな 🙂🙂 𝔘 é",
    "▁marks▁ ▁▁ <s> </s> <unk> <0x41> <|endoftext|> it's 'll",
    " " * 70 + "x" + "\n" * 9,
    "x" * 5_000,
]
INSULTS = ["idiot", "moron", "loser", "stupid", "pathetic"]
_COMMON_WORDS = (
    "the a of and to in is you that it was for on are with they be at one have this from by hot word but what some "
    "we can out other were all there when up use your how said each which their time will way about many then them "
    "would write like these long make thing see look more day could come number sound people over know water call "
    "first down side been now find good book tree small letter green"
).split()


def generate_text(seed, length):
    """Return a list of random words that are nearly all unique."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(length)]


def generate_comment(seed, insults=()):
    """Return a comment of 60 common words shuffled together with the given insults."""
    rng = random.Random(seed)
    words = [*rng.choices(_COMMON_WORDS, k=60), *insults]
    rng.shuffle(words)
    return " ".join(words)


def generate_labelled_comments(count=300):
    """Return (id, text, toxic) rows. Every fifth comment contains two insults and is labelled toxic."""
    return [
        (
            comment_id,
            generate_comment(
                comment_id,
                random.Random(comment_id).sample(INSULTS, 2 * (comment_id % 5 == 0)),
            ),
            int(comment_id % 5 == 0),
        )
        for comment_id in range(count)
    ]
