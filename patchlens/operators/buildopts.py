"""Build-option resolution over a whole source tree, and its use on commits.

The tree is resolved once into `file_config` (path -> CONFIG_ symbol) by
listing every candidate answer for every file and keeping the best-ranked
hit, instead of walking the file system per changed file. Precedence:

* A directory's build file is its Kbuild if present, else its Makefile;
  backslash-continued lines are joined. Rules match anywhere in a line
  (comments and conditionals are not evaluated); the earliest line wins.
* An object resolves to its first direct rule (`x-$(CONFIG_..)`, `obj-y`,
  `obj-m`), else to the result of its first containing composite
  (`name-objs`, `name-y`, `name-m`), recursively; cycles resolve nothing.
* The gate of a directory is the symbol of the first rule naming it in the
  nearest ancestor build file that names it with a symbol; unconditional
  rules pass on upward.
* A .c or .rs file is resolved from its directory upwards; at each level
  with a build file the first hit of: host program (no symbol), `<stem>.o`,
  the object's path relative to the level, a directory rule naming the
  level's own base name. Unconditional hits give the level's gate.
* A .h file takes its sibling .c's symbol; Makefile, Kbuild and Kconfig take
  their directory's gate; other files have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import ws_tokens
from ..plans.checkpoints import cut_lineage

BUILTIN = "BUILTIN"
MODULE = "MODULE"

# Rule shapes of kernel build files, each searched anywhere in a joined line.
_DIRECT_CONFIG = r"[A-Za-z0-9_\-]+-\$\((CONFIG_[A-Za-z0-9_]+)\)\s*[:+]?=\s*(.+)"
_OBJ_Y = r"obj-y\s*[:+]?=\s*(.+)"
_OBJ_M = r"obj-m\s*[:+]?=\s*(.+)"
_COMPOSITE = r"([A-Za-z0-9_\-]+)-(?:objs|y|m)\s*[:+]?=\s*(.+)"
_DIR_CONFIG = r"obj-\$\((CONFIG_[A-Za-z0-9_]+)\)\s*[:+]?=\s*(.+)"
_SUBDIR = r"subdir-\$\((CONFIG_[A-Za-z0-9_]+)\)\s*[:+]?=\s*(.+)"
_HOSTPROGS = r"hostprogs\s*[:+]?=\s*(.+)"

_SYMBOL = r"^CONFIG_[A-Za-z0-9_]+$"


def _dir_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _base_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def build_files(tree_files: DataFrame) -> DataFrame:
    """(dir, content) of each directory's usable build file: Kbuild over Makefile."""
    p = F.col("path")
    files = tree_files.where(_base_of(p).isin("Kbuild", "Makefile")).select(
        _dir_of(p).alias("dir"), (_base_of(p) == "Makefile").alias("_is_makefile"), "content"
    )
    chosen = files.groupBy("dir").agg(F.min_by("content", "_is_makefile").alias("content"))
    return chosen.where(F.coalesce(F.length("content"), F.lit(0)) > 0)


def build_lines(tree_files: DataFrame) -> DataFrame:
    """(dir, line_no, line): joined logical lines of each usable build file."""
    text = F.regexp_replace(F.regexp_replace("content", r"\r\n?", "\n"), r"\\[ \t\x0B\f]*\n", " ")
    return build_files(tree_files).select(
        "dir", F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    ).where(F.col("line") != "")


def _rule_rows(lines: DataFrame, pattern: str, kind: str, rank: int, target_group: int,
               result: Column) -> DataFrame:
    m = F.regexp_extract("line", pattern, target_group)
    return lines.where(F.col("line").rlike(pattern)).select(
        "dir", "line_no", F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
        F.explode(ws_tokens(m)).alias("target"), result.alias("result"),
    )


def parse_build_rules(tree_files: DataFrame) -> DataFrame:
    """One row per rule kind and target token: (dir, line_no, kind, rank, target, result).

    Kinds: `direct` (result a symbol, BUILTIN or MODULE), `composite` (result
    the containing object), `directory` (a symbol, BUILTIN or MODULE; the
    target keeps at most one trailing slash removed) and `hostprog`.
    rank orders kinds tested on the same line.
    """
    lines = build_lines(tree_files)

    def g(pattern: str, group: int) -> Column:
        return F.regexp_extract("line", pattern, group)

    direct = [
        _rule_rows(lines, _DIRECT_CONFIG, "direct", 0, 2, g(_DIRECT_CONFIG, 1)),
        _rule_rows(lines, _OBJ_Y, "direct", 1, 1, F.lit(BUILTIN)),
        _rule_rows(lines, _OBJ_M, "direct", 2, 1, F.lit(MODULE)),
    ]
    composite = [_rule_rows(lines, _COMPOSITE, "composite", 0, 2, F.concat(g(_COMPOSITE, 1), F.lit(".o")))]
    directory = [
        _rule_rows(lines, _DIR_CONFIG, "directory", 0, 2, g(_DIR_CONFIG, 1)),
        _rule_rows(lines, _OBJ_Y, "directory", 1, 1, F.lit(BUILTIN)),
        _rule_rows(lines, _OBJ_M, "directory", 2, 1, F.lit(MODULE)),
        _rule_rows(lines, _SUBDIR, "directory", 3, 2, g(_SUBDIR, 1)),
    ]
    directory = [d.withColumn("target", F.regexp_replace("target", "/$", "")) for d in directory]
    host = [_rule_rows(lines, _HOSTPROGS, "hostprog", 0, 1, F.lit(None).cast("string"))]
    out = direct[0]
    for d in direct[1:] + composite + directory + host:
        out = out.unionByName(d)
    return out


def _first_hit(rules: DataFrame, kind: str) -> DataFrame:
    """Per (dir, target): the result of the earliest line, then lowest rank."""
    return rules.where(F.col("kind") == kind).groupBy("dir", "target").agg(
        F.min_by("result", F.struct("line_no", "rank")).alias("result")
    )


def resolve_objects(rules: DataFrame) -> DataFrame:
    """(dir, target, result) for every object named in a build file.

    A direct rule answers at once; otherwise the first containing composite is
    followed. The walk is a frontier loop (one join per composite level) that
    carries the visited objects, so cycles end with no result.
    """
    direct = _first_hit(rules, "direct").withColumnRenamed("target", "cur").withColumnRenamed("result", "d_res")
    parent = _first_hit(rules, "composite").select("dir", F.col("target").alias("cur"), F.col("result").alias("next"))
    objects = rules.where(F.col("kind").isin("direct", "composite")).select("dir", "target").distinct()
    frontier = objects.select("dir", "target", F.col("target").alias("cur"), F.array("target").alias("seen"))
    resolved = []
    while True:
        step = frontier.join(direct, ["dir", "cur"], "left").join(parent, ["dir", "cur"], "left")
        step = cut_lineage(step)
        resolved.append(step.where(F.col("d_res").isNotNull()).select("dir", "target", F.col("d_res").alias("result")))
        frontier = step.where(
            F.col("d_res").isNull() & F.col("next").isNotNull() & ~F.array_contains("seen", F.col("next"))
        ).select("dir", "target", F.col("next").alias("cur"), F.array_append("seen", F.col("next")).alias("seen"))
        if frontier.isEmpty():
            break
    found = resolved[0]
    for r in resolved[1:]:
        found = found.unionByName(r)
    return objects.join(found, ["dir", "target"], "left")


def _ancestors(dir_col: Column) -> Column:
    """array<struct<k, child, parent>> for each level above a directory.

    Level k names the directory k steps up (`child`) and its parent; the root
    directory is ''.
    """
    parts = F.split(dir_col, "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(parts, 1, n - k), "/").alias("child"),
            F.when(n - k - 1 > 0, F.array_join(F.slice(parts, 1, F.greatest(n - k - 1, F.lit(1))), "/"))
            .otherwise(F.lit("")).alias("parent"),
            F.element_at(parts, n - k).alias("name"),
        ),
    )


def all_directories(tree_files: DataFrame) -> DataFrame:
    """Every non-root directory of the tree (those holding files and their ancestors)."""
    d = tree_files.select(_dir_of(F.col("path")).alias("d")).where(F.col("d") != "").distinct()
    return d.select(F.explode(_ancestors(F.col("d"))).alias("a")).select(F.col("a.child").alias("dir")).distinct()


def resolve_directories(rules: DataFrame, tree_files: DataFrame) -> DataFrame:
    """(dir, symbol): the gate of every directory, null when none.

    For each level above a directory, the first directory rule naming the
    level's base name in its parent's build file decides; symbols win,
    unconditional rules and missing entries pass on upward.
    """
    dirmap = _first_hit(rules, "directory")
    dirs = all_directories(tree_files)
    levels = dirs.select("dir", F.explode(_ancestors(F.col("dir"))).alias("a")).select(
        "dir", "a.k", F.col("a.parent").alias("p"), F.col("a.name").alias("name")
    )
    hits = levels.join(
        dirmap.select(F.col("dir").alias("p"), F.col("target").alias("name"), "result"), ["p", "name"]
    ).where(F.col("result").rlike(_SYMBOL))
    gate = hits.groupBy("dir").agg(F.min_by("result", "k").alias("symbol"))
    return dirs.join(gate, "dir", "left")


def resolve_sources(rules: DataFrame, tree_files: DataFrame, objects: DataFrame, gates: DataFrame) -> DataFrame:
    """(path, symbol) for every .c and .rs file.

    Every (level, test) candidate is listed; hits are ranked by level, then
    test, and the best one decides, including hits that give no symbol.
    """
    has_build = build_files(tree_files).select(F.col("dir").alias("level"))
    src = tree_files.where(F.col("path").rlike(r"\.(c|rs)$")).select(
        "path", _dir_of(F.col("path")).alias("d"), F.regexp_replace(_base_of(F.col("path")), r"\.(c|rs)$", "").alias("stem")
    )
    # Levels: the file's directory, each ancestor, and the tree root ('').
    lv = src.select(
        "path", "stem",
        F.explode(
            F.when(F.col("d") == "", F.array(F.struct(F.lit(0).alias("k"), F.lit("").alias("level"))))
            .otherwise(F.concat(
                F.transform(_ancestors(F.col("d")), lambda a: F.struct(a["k"].alias("k"), a["child"].alias("level"))),
                F.array(F.struct(F.size(F.split("d", "/")).alias("k"), F.lit("").alias("level"))),
            ))
        ).alias("l"),
    ).select("path", "stem", "l.k", "l.level").join(has_build, "level", "left_semi")
    rel = F.when(F.col("level") == "", F.col("path")).otherwise(F.expr("substring(path, length(level) + 2)"))
    lv = lv.withColumn("obj", F.concat("stem", F.lit(".o"))).withColumn(
        "rel_obj", F.regexp_replace(rel, r"\.(c|rs)$", ".o")
    ).withColumn("lname", _base_of(F.col("level")))

    host = rules.where(F.col("kind") == "hostprog").select(F.col("dir").alias("level"), F.col("target").alias("stem")).distinct()
    obj = objects.where(F.col("result").isNotNull()).select(F.col("dir").alias("level"), "target", "result")
    dirmap = _first_hit(rules, "directory").select(F.col("dir").alias("level"), F.col("target").alias("lname"), "result")
    t1 = lv.join(host, ["level", "stem"]).select("path", "k", "level", F.lit(1).alias("t"), F.lit(None).cast("string").alias("result"))
    t2 = lv.join(obj.withColumnRenamed("target", "obj"), ["level", "obj"]).select("path", "k", "level", F.lit(2).alias("t"), "result")
    t3 = lv.join(obj.withColumnRenamed("target", "rel_obj"), ["level", "rel_obj"]).select("path", "k", "level", F.lit(3).alias("t"), "result")
    t4 = lv.where(F.col("level") != "").join(dirmap, ["level", "lname"]).select("path", "k", "level", F.lit(4).alias("t"), "result")
    hits = t1.unionByName(t2).unionByName(t3).unionByName(t4)
    best = hits.groupBy("path").agg(F.min_by(F.struct("level", "result"), F.struct("k", "t")).alias("b")).select(
        "path", F.col("b.level").alias("level"), F.col("b.result").alias("result")
    )
    g = gates.select(F.col("dir").alias("level"), F.col("symbol").alias("gate"))
    sym = F.when(F.col("result").isin(BUILTIN, MODULE), F.col("gate")).otherwise(F.col("result"))
    resolved = best.join(g, "level", "left").select("path", sym.alias("symbol"))
    return src.select("path").join(resolved, "path", "left")


def build_file_config(tree_files: DataFrame) -> DataFrame:
    """(path, symbol) for every path of the tree; symbol is a CONFIG_ name or null."""
    rules = cut_lineage(parse_build_rules(tree_files))
    objects = resolve_objects(rules)
    gates = cut_lineage(resolve_directories(rules, tree_files))
    sources = resolve_sources(rules, tree_files, objects, gates)
    paths = tree_files.select("path", _dir_of(F.col("path")).alias("d"), _base_of(F.col("path")).alias("b"))
    sib = F.concat(F.when(F.col("d") == "", F.lit("")).otherwise(F.concat("d", F.lit("/"))),
                   F.regexp_replace("b", r"\.h$", ".c"))
    src_sym = sources.select(F.col("path").alias("_src"), F.col("symbol").alias("_src_sym"))
    gate_sym = gates.select(F.col("dir").alias("d"), F.col("symbol").alias("_gate"))
    out = (
        paths.withColumn("_src", F.when(F.col("b").endswith(".h"), sib).otherwise(F.col("path")))
        .join(src_sym, "_src", "left")
        .join(gate_sym, "d", "left")
    )
    sym = (
        F.when(F.col("path").rlike(r"\.(c|rs)$") | F.col("b").endswith(".h"), F.col("_src_sym"))
        .when(F.col("b").isin("Makefile", "Kbuild", "Kconfig"), F.col("_gate"))
    )
    return out.select("path", F.when(sym.rlike(_SYMBOL), sym).alias("symbol"))


def commit_configs(commits: DataFrame, file_config: DataFrame) -> DataFrame:
    """(hash, configs, config_note) from each commit's changed files.

    configs: distinct symbols in first-seen file order. With none, the note is
    null for a commit without files, `File not found` when no path exists in
    the tree, else `No CONFIG_ found`.
    """
    return with_configs(commits.select("hash"), commits, file_config)


def with_configs(rows: DataFrame, commits: DataFrame, file_config: DataFrame) -> DataFrame:
    """Rows of `commits` (any columns with `hash`) with the configs and config_note of commit_configs."""
    exploded = commits.select("hash", F.posexplode("files").alias("pos", "path"))
    fc = file_config.select("path", "symbol", F.lit(True).alias("_exists"))
    joined = exploded.join(fc, "path", "left")
    per = joined.groupBy("hash").agg(
        F.sort_array(F.collect_list(F.struct("pos", "symbol"))).alias("_s"),
        F.max(F.coalesce("_exists", F.lit(False))).alias("_any"),
    )
    configs = F.array_distinct(F.filter(F.transform("_s", lambda s: s["symbol"]), lambda x: x.isNotNull()))
    out = rows.join(per.select("hash", configs.alias("configs"), "_any"), "hash", "left")
    configs = F.coalesce("configs", F.array().cast("array<string>"))
    note = (
        F.when(F.size(configs) > 0, F.lit(None))
        .when(F.col("_any").isNull(), F.lit(None))
        .when(~F.col("_any"), F.lit("File not found"))
        .otherwise(F.lit("No CONFIG_ found"))
    )
    return out.select(*rows.columns, configs.alias("configs"), note.cast("string").alias("config_note"))


def config_applicability(entries: DataFrame, configs: DataFrame, branch_settings: DataFrame) -> DataFrame:
    """(branch, hash, applicability) of logged entries against their series' settings.

    No configuration for the branch gives null; otherwise any symbol set to y
    gives `y-applicable`, else any set to m `m-applicable`, else
    `Not applicable`. Values ignore case.
    """
    has_cfg = branch_settings.select("branch").distinct().withColumn("_has", F.lit(True))
    e = entries.select("branch", "hash").join(configs.select("hash", "configs"), "hash", "left")
    sym = e.select("branch", "hash", F.explode("configs").alias("symbol"))
    settings = branch_settings.select("branch", "symbol", F.lower("value").alias("v"))
    vals = sym.join(settings, ["branch", "symbol"])
    rank = vals.groupBy("branch", "hash").agg(
        F.max(F.when(F.col("v") == "y", 2).when(F.col("v") == "m", 1).otherwise(0)).alias("_r")
    )
    label = (
        F.when(F.col("_has").isNull(), F.lit(None))
        .when(F.col("_r") == 2, F.lit("y-applicable"))
        .when(F.col("_r") == 1, F.lit("m-applicable"))
        .otherwise(F.lit("Not applicable"))
    )
    return (
        entries.select("branch", "hash")
        .join(has_cfg, "branch", "left")
        .join(rank, ["branch", "hash"], "left")
        .select("branch", "hash", label.cast("string").alias("applicability"))
    )


def apply_exclusions(commits: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Marks commits touching never-shipped paths `File in NO list`.

    Each changed path is expanded into itself and its directory prefixes
    (`a/`, `a/b/`, ...) so the test is an equi join against the (small)
    exclusion list instead of a prefix scan. Other rows keep their label.
    """
    files = exclusions.where(F.col("kind") == "file").select(F.col("path").alias("key"))
    dirs = exclusions.where(F.col("kind") == "dir").select(F.col("path").alias("key"))
    dirs_bare = dirs.select(F.regexp_replace("key", "/$", "").alias("key"))
    keys = files.unionByName(dirs_bare).distinct()
    paths = commits.select("branch", "hash", F.explode("files").alias("path"))
    parts = F.split("path", "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    as_dir = paths.select("branch", "hash", F.explode(
        F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))).alias("key"))
    hit_dir = as_dir.join(dirs, "key", "left_semi")
    hit_exact = paths.select("branch", "hash", F.col("path").alias("key")).join(keys, "key", "left_semi")
    hit = hit_dir.unionByName(hit_exact).select("branch", "hash").distinct().withColumn("_x", F.lit(True))
    return commits.join(hit, ["branch", "hash"], "left").withColumn(
        "applicability", F.when(F.col("_x"), F.lit("File in NO list")).otherwise(F.col("applicability"))
    ).drop("_x")
