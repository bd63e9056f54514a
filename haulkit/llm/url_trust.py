"""URL verdicts from rules and from what the linked hosts are worth.

Rules name hosts and paths that are allowed or blocked. Where no rule fits, the link
graph decides: trust spreads from allowed hosts along their links (personalised
PageRank), distrust from blocked hosts against the links, to those who point at
them. Both are set against what the host would get if all hosts were seeds, so that they don't grow with its
links. A host is blocked when it has more distrust than an ordinary one, and too much next to its trust. Hosts that
are only named, and the domains above a host, pass both on though they have no pages.

Only pairs of hosts are shuffled, added up before that, so a host with very
many pages weighs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from haulkit.llm.line_dedup import ascii_lower
from haulkit.llm.storage import stored

#: Attributes that link to other pages or files, and the host in those with a full address.
LINK = r"(?i)\b(?:href|src|action)\s*="
LINKED_HOST = LINK + r"\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"
#: Host names as they stand in addresses and notices of a page without links.
HOST_NAME = r"(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
#: Domains such as co.uk, whose subdomains have nothing to do with each other.
SHARED_DOMAIN = r"^(com?|org?|net?|ac|edu|gov?|gob|mil)\.[a-z]{2}$"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host or a subdomain of it is ``host`` and whose path begins ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spread(edges: DataFrame, nodes: DataFrame, seeds: DataFrame, damping: float, least_change: float = 0.02) -> DataFrame:
    """``(host, what, mass)``: what each of ``nodes`` gets of each kind of mass (``what``) from its seeds along ``(source,
    target, what, share)``, relative to what it would get if every node were a seed. All kinds spread in the same
    rounds, until one moves less than ``least_change`` of all mass."""
    weights = seeds.groupBy("what").agg(F.sum("weight").alias("total"))  # a row for each kind
    own = seeds.join(F.broadcast(weights), "what").select("host", "what", (F.col("weight") / F.col("total")).alias("mass"))
    start = stored(nodes.withColumn("what", F.explode(F.array(F.lit("trust"), F.lit("distrust")))).join(own, ["host", "what"], "left").select(
        "host", "what", F.coalesce("mass", F.lit(0.0)).alias("mass"), F.lit(1 / max(1, nodes.count())).alias("usual")), "start")
    columns, now = ["mass", "usual"], start
    while True:
        moved = now.withColumnRenamed("host", "source").join(edges, ["source", "what"]).select(
            F.col("target").alias("host"), "what", *((F.col(c) * F.col("share") * damping).alias(c) for c in columns))
        kept = start.select("host", "what", *((F.col(c) * (1 - damping)).alias(c) for c in columns))
        old = now.select("host", "what", *(F.col(c).alias(f"old_{c}") for c in columns))
        after = moved.unionByName(kept).unionByName(old, allowMissingColumns=True).groupBy("host", "what").agg(
            *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in [*columns, "old_mass", "old_usual"]))
        change = Observation()
        now = stored(after.observe(change, *(F.sum(F.abs(F.col(c) - F.col(f"old_{c}"))).alias(c) for c in columns)), "spread").select("host", "what", *columns)
        if max(change.get[c] or 0.0 for c in columns) < least_change:
            return now.select("host", "what", (F.col("mass") / F.col("usual")).alias("mass"))


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    out = links.groupBy(source).agg(F.count("*").alias("n"))
    return links.join(out, source).select(F.col(source).alias("source"), F.col(target).alias("target"), (1 / F.col("n")).alias("share"))


def _domains(hosts: DataFrame) -> DataFrame:
    """``(host, to)``: every host with the domain above it, that one with the next, and so on, down to two labels."""
    # A real name has at most 253 characters; a port may follow. Addresses of digits have no domain.
    name = F.when(F.length("host") <= 260, F.regexp_extract("host", r"^((?:[^.:]+\.)+[^.:\d][^.:]*)(?::\d*)?$", 1))
    labels = hosts.select("host", F.split(name, r"\.").alias("labels")).filter("size(labels) > 1")
    above = F.expr("transform(sequence(1, size(labels) - 1), i -> array_join(slice(labels, i, size(labels)), '.'))")
    chain = F.array_distinct(F.concat(F.array("host"), F.filter(above, lambda x: ~x.rlike(SHARED_DOMAIN))))
    return (labels.select(chain.alias("chain")).filter("size(chain) > 1")
            .select(F.explode(F.expr("arrays_zip(slice(chain, 1, size(chain) - 1), slice(chain, 2, size(chain) - 1))")).alias("pair"))
            .select(F.col("pair")["0"].alias("host"), F.col("pair")["1"].alias("to")))


def judge_urls(pages: DataFrame, rules: dict[str, str], damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A host links to the hosts that the link attributes of its pages
    name, or their texts where they have no such attributes. Each domain and the one above it link to each other. Hosts with
    pages that are allowed are seeds of trust, by the share of these pages. Seeds of distrust are hosts that a rule
    blocks as a whole; a blocked path says nothing against other pages. Without a rule, a page is blocked if its host's ``distrust`` is
    1, that of an ordinary host, or more, and over ``threshold`` of ``trust`` and ``distrust`` together. It is allowed otherwise, so
    also where neither reaches. A url that is null or has no host is judged like a host of its own.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    html = F.coalesce("html", F.lit(""))
    named = F.array_distinct(F.transform(F.when(html.rlike(LINK), F.regexp_extract_all(html, F.lit(LINKED_HOST), F.lit(1)))
                                         .otherwise(F.regexp_extract_all(html, F.lit(HOST_NAME), F.lit(0))), F.lower))
    seen = stored(judged.select("page_id", "host", "path", rule.alias("rule"), named.alias("named")), "pages")

    speak = {"allow": [r for r, v in rules.items() if v == "allow"], "block": [r for r, v in rules.items() if v == "block" and not r.partition("/")[2]]}
    hosts = seen.groupBy("host").agg(F.count("*").alias("pages"), *(F.count_if(F.col("rule").isin(speak[v])).alias(v) for v in speak))
    hosts = stored(hosts, "hosts")
    named = seen.select("host", F.explode("named").alias("to")).distinct()
    domains = _domains(hosts.select("host").unionByName(named.select(F.col("to").alias("host"))).distinct())
    links = named.unionByName(domains).unionByName(domains.select(F.col("to").alias("host"), F.col("host").alias("to")))
    links = stored(links.filter("host <> '' and to <> '' and host <> to").distinct(), "links")
    unseen = links.select("host").unionByName(links.select(F.col("to").alias("host"))).distinct().join(hosts, "host", "left_anti")
    unseen = unseen.select("host", rule_for(F.col("host"), F.lit("/"), rules).alias("rule")).filter("rule is not null")

    def seeds(verdict: str, what: str) -> DataFrame:
        covered = unseen.filter(F.col("rule").isin(speak[verdict])).select("host", F.lit(1.0).alias("weight"))
        return (hosts.filter(F.col(verdict) > 0).select("host", (F.col(verdict) / F.col("pages")).alias("weight"))
                .unionByName(covered).withColumn("what", F.lit(what)))

    nodes = stored(hosts.select("host").unionByName(links.select("host")).unionByName(links.select(F.col("to").alias("host"))).distinct(), "nodes")
    edges = stored(_shares(links, "host", "to").withColumn("what", F.lit("trust")).unionByName(
        _shares(links, "to", "host").withColumn("what", F.lit("distrust"))), "edges")
    spread = _spread(edges, nodes, stored(seeds("allow", "trust").unionByName(seeds("block", "distrust")), "seeds"), damping)
    of = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.col("mass"))), F.lit(0.0)).alias(what)
    rated = spread.groupBy("host").agg(of("trust"), of("distrust"))
    verdict = reduce(lambda other, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(other), rules,
                     F.when((F.col("distrust") >= 1) & (F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))), "block").otherwise("allow"))
    return seen.join(rated, "host").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
