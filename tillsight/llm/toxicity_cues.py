"""Hand-written toxicity labelling functions. They are English-only; lexicons mined from labels cover other languages."""

from tillsight.llm.kernels.voters import Lexicon, VoterEnsemble

# Abusive words and stems, by category.
_WORD_LISTS = {
    "insults": """bozo buffoon clown clowns cretin* dimwit* dumb dumbass* dunce fool fools idiot* imbecil* jerk jerks
        moron* stupid*""",
    "contempt": "despicable disgust* hideous loser losers pathetic repulsive revolting ugly useless vile worthless",
    "dehumanising": "degenerate filth* garbage lowlife* maggot* parasite parasites scum* subhuman trash vermin",
    "profanity": """arse arsehol* ass asshole* bastard* bitch* bullshi* crap cunt* dickhea* fuck* motherf* piss* shit*
        wank*""",
    "violence": "behead* butcher exterminate kill lynch* murder slaughter stab strangle torture",
}

# Regular expressions for abusive phrases, in RE2 syntax.
_PATTERNS = {
    "personal_attack": (
        r"(?i)\byou(?:['’]re| are)? (?:an? |so |such an? )?(?:dumb|fool|idiot|loser|moron|pathetic|stupid|worthless)"
    ),
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you|kill yourself)\b",
    "threat": r"(?i)\bi(?:['’]ll| will|['’]m going to| am going to) (?:beat|destroy|hurt|kill) you\b",
    "hatred": r"(?i)\b(?:i hate (?:you|all)|should all (?:die|burn))\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{2,}!",
}

HEURISTIC_VOTERS = VoterEnsemble(
    tuple(Lexicon(name, tuple(words.split())) for name, words in _WORD_LISTS.items()),
    _PATTERNS,
)
