"""The geographic hierarchy and place resolution.

The hierarchy is not a tree: islands roll up to divisions and, separately, to
hub-versus-outer status; two councils are sums of hub villages while the third
stands for a whole island. A node table plus a (child, ancestor) membership
table expresses all of it, and rollups become one membership join and one
grouped sum. Geography tables are bounded by the country, not by the register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.text import GAP, norm, spellings

#: Synonyms are looked up by at most this many of their first characters.
TERM_START = 3

NODE_COLUMNS = ("geo", "name", "code", "division", "oi_st", "island", "council")


def _node(df: DataFrame, geo: str, name: Column, code: Column | None = None, division: Column | None = None,
          oi_st: Column | None = None, island: Column | None = None, council: Column | None = None) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.select(
        F.lit(geo).alias("geo"), name.alias("name"), (code if code is not None else none).alias("code"),
        (division if division is not None else none).alias("division"),
        (oi_st if oi_st is not None else none).alias("oi_st"),
        (island if island is not None else none).alias("island"),
        (council if council is not None else none).alias("council"),
    )


def hierarchy_nodes(geo_codes: DataFrame, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """One row per (geo, name) over all six tiers, with ancestor attributes.

    Tiers: national, division, oi_st, island, council, village (hub villages
    only). Where a name repeats within a tier, the row with the smallest code wins.
    """
    g = geo_codes
    c = F.col
    parts = [
        _node(g.limit(1), "national", F.lit("national")),
        _node(g, "division", c("division_name"), c("division_code")),
        _node(g, "oi_st", c("oi_st")),
        _node(g, "island", c("island_name"), c("island_code"), c("division_name"), c("oi_st")),
        _node(g.filter(c("council").isNotNull()), "council", c("council"), None, c("division_name"), c("oi_st"),
              c("island_name")),
        _node(g.filter(c("island_name") == hub), "village", c("village_name"), c("village_code"),
              c("division_name"), c("oi_st"), c("island_name"), c("council")),
    ]
    nodes = parts[0]
    for p in parts[1:]:
        nodes = nodes.unionByName(p)
    order = F.struct(F.col("code").isNull(), F.length("code"), F.col("code"), F.col("division"), F.col("island"))
    first = nodes.groupBy("geo", "name").agg(F.min_by(F.struct(*NODE_COLUMNS[2:]), order).alias("_a"))
    return first.select("geo", "name", *[F.col(f"_a.{k}").alias(k) for k in NODE_COLUMNS[2:]])


def hierarchy_membership(geo_codes: DataFrame, hub: str = presets.HUB_ISLAND,
                         north: str = presets.NORTH_ISLAND, north_council: str = presets.COUNCIL_NORTH) -> DataFrame:
    """Every distinct (child, ancestor) pair of the geography, no self pairs.

    Islands belong to their division, their oi_st and the nation; hub villages
    to their council and the hub island; the northern island to its council.
    """
    g = geo_codes
    c = F.col

    def pair(df: DataFrame, cg: str, cn: Column, pg: str, pn: Column) -> DataFrame:
        return df.select(F.lit(cg).alias("child_geo"), cn.alias("child_name"),
                         F.lit(pg).alias("parent_geo"), pn.alias("parent_name"))

    hub_v = g.filter(c("island_name") == hub)
    pairs = [
        pair(g, "island", c("island_name"), "division", c("division_name")),
        pair(g, "island", c("island_name"), "oi_st", c("oi_st")),
        pair(g, "island", c("island_name"), "national", F.lit("national")),
        pair(hub_v.filter(c("council").isNotNull()), "village", c("village_name"), "council", c("council")),
        pair(hub_v, "village", c("village_name"), "island", F.lit(hub)),
        pair(g.filter((c("island_name") == north) & (c("council") == north_council)).limit(1),
             "island", F.lit(north), "council", F.lit(north_council)),
    ]
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    return out.distinct()


def hierarchy_levels(geo_codes: DataFrame, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Division, island and hub-village names in numeric census-code order, ranked within tier."""
    from pyspark.sql import Window

    g = geo_codes
    c = F.col
    parts = (
        g.select(F.lit("division").alias("geo"), c("division_name").alias("name"), c("division_code").alias("code")),
        g.select(F.lit("island").alias("geo"), c("island_name").alias("name"), c("island_code").alias("code")),
        g.filter(c("island_name") == hub).select(F.lit("village").alias("geo"), c("village_name").alias("name"),
                                                  c("village_code").alias("code")),
    )
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    lv = allp.groupBy("geo", "name").agg(F.min(F.trim(c("code")).try_cast("int")).alias("code_num"))
    w = Window.partitionBy("geo").orderBy(F.asc_nulls_last("code_num"), "name")
    return lv.withColumn("level_rank", F.row_number().over(w).cast("int"))


def island_dimension(geo_codes: DataFrame) -> DataFrame:
    """One row per island: division name and code, island code (smallest codes win on repeats)."""
    return geo_codes.groupBy("island_name").agg(
        F.min_by(F.struct("division_name", "division_code", "island_code"),
                 F.struct("island_code", "division_code")).alias("_d")
    ).select("island_name", F.col("_d.division_name").alias("division_name"),
             F.col("_d.division_code").alias("division_code"), F.col("_d.island_code").alias("island_code"))


def with_hierarchy(df: DataFrame, geo_codes: DataFrame, hub: str = presets.HUB_ISLAND,
                   north: str = presets.NORTH_ISLAND) -> DataFrame:
    """Add division, codes, hub flags, ``oi_st`` and council to rows carrying island and villages.

    An 'unclassified' island makes division and both codes 'unclassified'.
    """
    dim = island_dimension(geo_codes).select(
        F.col("island_name").alias("_isl"), F.col("division_name").alias("_div"),
        F.col("division_code").alias("_divc"), F.col("island_code").alias("_islc"))
    out = df.join(dim, df["island"] == dim["_isl"], "left")
    island = F.col("island")
    unc = F.lit(presets.UNCLASSIFIED)
    is_unc = island == presets.UNCLASSIFIED

    def attr(src: str) -> Column:
        return F.when(is_unc, unc).otherwise(F.col(src))

    st_v = F.col("st_village")
    council = (
        F.when(st_v == presets.UNCLASSIFIED, unc)
        .when((island == hub) & (st_v == presets.HUB_ABSORBER_VILLAGE), F.lit(presets.COUNCIL_HUB_ABSORBER))
        .when((island == hub) & st_v.isNotNull(), F.lit(presets.COUNCIL_HUB_OTHER))
        .when(island == north, F.lit(presets.COUNCIL_NORTH))
    )
    oi_st = (
        F.when(island.isNull(), F.lit(None).cast("string"))
        .when(island == hub, F.lit("st"))
        .when(is_unc, unc)
        .otherwise(F.lit("oi"))
    )
    return out.withColumns({
        "division": attr("_div"),
        "division_code": attr("_divc"),
        "island_code": attr("_islc"),
        "oi_st": oi_st,
        "island_st_bin": F.coalesce(island == hub, F.lit(False)),
        "island_nt_bin": F.coalesce(island == north, F.lit(False)),
        "council": council,
    }).drop("_isl", "_div", "_divc", "_islc")


def with_synonyms(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rows of ``addresses`` (distinct, normalised ``address``) with each synonym they hold as a literal substring.

    Every address looks up the synonyms that start with one to three characters
    found somewhere in it, and only those are searched for in full. An address
    also has rows without a synonym. All its rows stay together.
    """
    terms = gazetteer.select(norm("search_term").alias("_term"), F.col("official_name").alias("_official"),
                             F.lower(F.trim("category")).alias("_cat")).dropna(subset=["_term"])
    terms = terms.withColumn("_start", F.substring("_term", 1, TERM_START))
    starts = F.transform(F.sequence(F.lit(1), F.char_length("address")), lambda i: F.array(
        *[F.substring(F.col("address"), i, F.lit(n)) for n in range(1, TERM_START + 1)]))
    return addresses.select("*", F.explode(F.array_distinct(F.flatten(starts))).alias("_found")).join(
        terms, (F.col("_found") == F.col("_start")) & (F.instr(F.col("address"), F.col("_term")) > 0), "left")


def phrases(address: Column, most_words: int) -> Column:
    """The distinct phrases of an address: up to so many neighbouring words of letters, joined by single spaces."""
    words = F.regexp_extract_all(address, F.lit(r"(\p{L}+)"), 1)
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(F.least(F.lit(most_words), F.size(words) - i + 1), F.lit(1))),
                              lambda n: F.array_join(F.slice(words, i, n), " ")))))


def synonym_suggestions(addresses: DataFrame, gazetteer: DataFrame, min_length: int = 5) -> DataFrame:
    """Phrases one character away from a synonym, in addresses that hold no synonym, with the rows that have them.

    ``addresses`` has one row per register line (``address``). Only synonyms of
    at least ``min_length`` characters count. Phrases and synonyms meet in an
    index of their spellings with one character left out.
    """
    counts = addresses.select(norm("address").alias("address")).dropna().groupBy("address").agg(F.count("*").alias("n"))
    unplaced = with_synonyms(counts, gazetteer).groupBy("address", "n").agg(F.count("_term").alias("_hits")).where("_hits = 0")
    terms = gazetteer.select(norm("search_term").alias("term"), "official_name", "category").where(F.char_length("term") >= min_length)
    # One inserted space makes a phrase one word longer than the synonym.
    most_words = terms.select(F.max(F.size(F.split("term", " ")) + 1)).first()[0] or 1
    found = unplaced.select("n", F.explode(phrases(F.col("address"), most_words)).alias("phrase")).groupBy("phrase").agg(F.sum("n").alias("n"))
    found = found.where(F.char_length("phrase") >= min_length - 1)

    def keys(text: str, shorter: str, longer: str) -> Column:
        """Spellings marked by the kind of change, so that two different deletions never meet."""
        mark = lambda kind: lambda spelling: F.concat(F.lit(kind), spelling)
        return F.explode(F.concat(
            F.transform(spellings(F.col(text), GAP), mark("replaced ")), F.transform(spellings(F.col(text), ""), mark(shorter)),
            F.array(F.concat(F.lit(longer), F.col(text))))).alias("_key")

    near = found.select("phrase", "n", keys("phrase", "deleted ", "inserted ")).join(
        terms.select("*", keys("term", "inserted ", "deleted ")), "_key").where("phrase <> term")
    return near.select("phrase", "official_name", "category", "n").distinct()


def gazetteer_match(addresses: DataFrame, gazetteer: DataFrame, address_col: str = "address") -> DataFrame:
    """Candidate places per distinct normalised address, by literal substring of any synonym.

    Addresses are made distinct first (a partial aggregate per task, so a very
    common address is cheap). That is their only shuffle.
    """
    addr = addresses.select(norm(address_col).alias("address")).dropna().distinct()
    hits = with_synonyms(addr, gazetteer)

    def cands(cat: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("_cat") == cat, F.col("_official"))))

    return hits.groupBy("address").agg(
        cands("island").alias("islands"), cands("st village").alias("st_villages"),
        cands("nt village").alias("nt_villages"),
    )


def resolve_addresses(matches: DataFrame, address_codes: DataFrame, geo_codes: DataFrame,
                      hub: str = presets.HUB_ISLAND, north: str = presets.NORTH_ISLAND) -> DataFrame:
    """Suggest island and villages per address from manual entries, unique matches and inference.

    Island: a manual entry that is official or 'unclassified'; else the only
    candidate island; else, with no island candidate, the hub when only hub
    villages matched or the northern island when only its villages did. A
    village is set only under its own island: an official manual entry (a
    village of that island), else the only candidate. Manual entries come from
    the address lookup row whose clean value is the address (smallest
    ``code_id`` when several).
    """
    def names(df: DataFrame, col: str, out: str) -> DataFrame:
        return F.broadcast(df.select(F.col(col).alias(out)).distinct())

    islands = names(geo_codes, "island_name", "_isl_ok")
    hub_villages = names(geo_codes.filter(F.col("island_name") == hub), "village_name", "_st_ok")
    north_villages = names(geo_codes.filter(F.col("island_name") == north), "village_name", "_nt_ok")
    manual = address_codes.filter(F.col("original_column") == "address").groupBy("clean_value").agg(
        F.min_by(F.struct("island_manual", "st_village_manual", "nt_village_manual"), F.col("code_id")).alias("_m"))
    manual = manual.select(F.col("clean_value").alias("_cv"), F.col("_m.island_manual").alias("_im"),
                                      F.col("_m.st_village_manual").alias("_sm"),
                                      F.col("_m.nt_village_manual").alias("_nm"))
    m = matches.join(manual, matches["address"] == F.col("_cv"), "left")
    m = m.join(islands, F.col("_im") == F.col("_isl_ok"), "left") \
        .join(hub_villages, F.col("_sm") == F.col("_st_ok"), "left") \
        .join(north_villages, F.col("_nm") == F.col("_nt_ok"), "left")
    n_isl, n_st, n_nt = F.size("islands"), F.size("st_villages"), F.size("nt_villages")
    island = (
        F.when(F.col("_isl_ok").isNotNull() | (F.col("_im") == presets.UNCLASSIFIED), F.col("_im"))
        .when(n_isl == 1, F.col("islands")[0])
        .when((n_isl == 0) & (n_st > 0) & (n_nt == 0), F.lit(hub))
        .when((n_isl == 0) & (n_nt > 0) & (n_st == 0), F.lit(north))
    )
    m = m.withColumn("island", island)
    st = F.when(F.col("island") == hub,
                F.when(F.col("_st_ok").isNotNull(), F.col("_sm")).when(n_st == 1, F.col("st_villages")[0]))
    nt = F.when(F.col("island") == north,
                F.when(F.col("_nt_ok").isNotNull(), F.col("_nm")).when(n_nt == 1, F.col("nt_villages")[0]))
    return m.withColumns({"st_village": st, "nt_village": nt}).drop(
        "_cv", "_im", "_sm", "_nm", "_isl_ok", "_st_ok", "_nt_ok")


def domain_violations(census: DataFrame, geo_codes: DataFrame, hub: str = presets.HUB_ISLAND) -> DataFrame:
    """Distinct census (geo, name) pairs missing from the official geography."""
    c = census.select(norm("geo").alias("geo"), norm("name").alias("name")).distinct()
    official = geo_codes.select(F.lit("island").alias("geo"), norm("island_name").alias("name")).unionByName(
        geo_codes.filter(F.col("island_name") == hub).select(F.lit("village").alias("geo"),
                                                              norm("village_name").alias("name"))).distinct()
    c = c.filter(F.col("geo").isin("island", "village"))
    return c.join(F.broadcast(official), ["geo", "name"], "left_anti")
