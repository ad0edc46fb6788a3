"""Words and patterns of urls that tell pages unwanted in a training corpus, by category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patfold.llm import urls


@dataclass(frozen=True)
class Category:
    """``words`` count anywhere in a url; ``host_words`` have harmless uses in paths and count in the host only.

    ``host_parts`` are patterns of what a host may contain inside longer words.
    """

    words: str
    host_words: str = ""
    host_parts: str = ""


CATEGORIES = {
    "gambling": Category(
        "baccarat blackjack bookmaker bookmakers casino casinos gambling jackpot jackpots poker roulette sportsbook sportsbooks sportwetten",
        "bet bets betting bingo lotto slot slots wager wagers wetten apuestas",
        "casino sportsbet onlinepoker",
    ),
    "adult": Category(
        "bdsm camgirl camgirls erotik hentai milf porn porno pornos pornography sexcam sexcams xxx",
        "adult adults erotic erotica escort escorts fetish nude nudes sex sexy",
        "porn(?!ic) xvideo sexcam",
    ),
    "advertising and tracking": Category(
        "adserver adservers adservice clickbank doubleclick popunder popunders",
        "ad ads advert adverts advertising affiliate affiliates banners telemetry tracker trackers tracking",
        "doubleclick clicktrack",
    ),
    "spam": Category(
        "linkfarm linkfarms warez keygen keygens",
        "backlinks clickbait payday spam spammer spammers",
    ),
    "pharmacy": Category(
        "cialis kamagra levitra phentermine sildenafil tadalafil tramadol viagra xanax",
        "meds pill pills pillen pharmacies pharmacy",
        "viagra onlinepharmacy",
    ),
}


def unwanted_rules(spark: SparkSession) -> DataFrame:
    """Rules that block the urls of all categories; site rules outrank them."""
    words, host_words, host_parts = (
        sorted({x for c in CATEGORIES.values() for x in part(c).split()})
        for part in (lambda c: c.words, lambda c: c.host_words, lambda c: c.host_parts)
    )
    return (
        urls.word_rules(spark, words)
        .union(urls.word_rules(spark, host_words, host_only=True))
        .union(urls.host_part_rules(spark, host_parts))
    )
