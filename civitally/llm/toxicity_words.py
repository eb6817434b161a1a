"""English lexicon for the toxicity grammar, grouped by role. Each word has exactly one role.

Tokens are split at apostrophes, so "isn't" yields the negation "t" and "you're" yields the copula "re".
"""

ENGLISH_ROLES = {
    # Insulting nouns, and adjectives that are insulting when applied to a person.
    "slur": "idiot idiots moron morons imbecile cretin fool fools loser losers jerk bastard asshole scum scumbag freak",
    "adjective": "idiotic moronic stupid dumb brainless pathetic worthless useless disgusting repulsive vile ugly",
    # Harm verbs: usually literal ("harm") and usually figurative ("rough").
    "harm": "kill murder shoot stab strangle choke lynch behead maim torture poison drown hurt harm punch",
    "rough": "beat destroy burn crush smash kick break",
    # Context cues that a harm verb is literal ("body", "violence") or figurative ("contest").
    "body": "face head neck throat skull teeth legs bones",
    "violence": "up death dead alive senseless",
    "contest": "game match final finals race league tournament championship season team election debate chess tennis",
    # Pronouns and other referents.
    "speaker": "i we",
    "addressee": "you yourself yourselves u",
    "person": "he she him her they them someone anyone everyone man men woman women boy girl guy person people "
    "child children kids family mother father wife husband son daughter brother sister friend boss neighbour teacher",
    "thing": "it",
    # Function words, modifiers, reporting verbs and punctuation.
    "determiner": "the a an this that these those all every my your his our their",
    "copula": "am m is s are re was were be isn aren wasn weren look looks seem seems",
    "filler": "so such very too quite most little big total complete utter absolute damn piece of and",
    "intent": "will ll won would shall gonna going should must want wanna",
    "negation": "not t no never nobody neither nor hardly cannot",
    "reluctance": "hesitate afraid fail refuse doubt deny",
    "limiter": "only just merely wonder",
    "saying": "say said says wrote writes tell told tells called calls claimed shouted yelled warned threatened "
    "quoted reported according",
    "quote": '" “ ” « » „',
    "pause": ", : but because or",
}
