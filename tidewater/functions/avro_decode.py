"""Avro binary decoding as generated Spark SQL column expressions.

An Avro datum is a sequence of fields with no names or tags, so decoding is
sequential: every field starts where the previous one ended.  The decoder
compiles each writer schema into a list of steps (one per primitive read) and
carries a byte cursor column from step to step.  Each step is its own
projection, so the expression tree grows linearly with the number of fields,
and everything stays in the JVM inside whole-stage code generation: no Python
worker, no shuffle.

Several writer schemas can be decoded in the same scan.  A selector column
(normally the schema id from the message header) picks the schema of each row;
step ``j`` then performs the ``j``-th read of that row's schema.

Supported types: null, boolean, int, long, float, double, bytes, string, enum,
fixed, nested records and unions of those.  Arrays and maps need a loop whose
length depends on the data and are rejected with ``SchemaError``.

Failure rules follow the Avro binary specification and the Java reader: a
long varint is at most 10 bytes; an int, and every length and index, at most
5 (5 bytes already hold values beyond any binary Spark can hold); a negative
length, a length past the end of the value, a union or enum index out of
range, or running out of bytes makes the whole datum fail.  Bytes after a complete datum are ignored.
Invalid UTF-8 inside strings is replaced by U+FFFD.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field
from typing import Any, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro_schema import SchemaError, non_null_branch, spark_type

# Kind codes of one read step.
K_BOOLEAN, K_INT, K_LONG, K_FLOAT, K_DOUBLE, K_LENGTH, K_ENUM, K_FIXED, K_UNION = range(1, 10)
_VARINT_KINDS = (K_INT, K_LONG, K_LENGTH, K_ENUM, K_UNION)

_counter = itertools.count()


@dataclass
class Step:
    kind: int
    path: tuple | None
    cond: tuple = ()  # ((union step index, branch index), ...) that must all hold
    param: int | None = None  # enum symbol count, union branch count, fixed size
    avro: Any = None  # the Avro type read by this step
    is_string: bool = False


@dataclass
class Program:
    steps: list[Step] = field(default_factory=list)
    # output path -> (step index, avro type) or nested dict for records
    leaves: dict[tuple, tuple[int, Any]] = field(default_factory=dict)
    avro: Any = None


def compile_schema(avro: Any) -> Program:
    """Compile a parsed Avro schema into its sequence of read steps."""
    prog = Program(avro=avro)
    _compile(avro, (), (), prog)
    return prog


def _compile(avro: Any, path: tuple, cond: tuple, prog: Program) -> None:
    kind = avro["type"]
    simple = {
        "boolean": K_BOOLEAN,
        "int": K_INT,
        "long": K_LONG,
        "float": K_FLOAT,
        "double": K_DOUBLE,
        "bytes": K_LENGTH,
        "string": K_LENGTH,
    }
    if kind == "null":
        return
    if kind in simple:
        prog.steps.append(Step(simple[kind], path, cond, None, avro, kind == "string"))
        prog.leaves[path] = (len(prog.steps) - 1, avro)
        return
    if kind == "enum":
        prog.steps.append(Step(K_ENUM, path, cond, len(avro["symbols"]), avro))
        prog.leaves[path] = (len(prog.steps) - 1, avro)
        return
    if kind == "fixed":
        prog.steps.append(Step(K_FIXED, path, cond, int(avro["size"]), avro))
        prog.leaves[path] = (len(prog.steps) - 1, avro)
        return
    if kind == "record":
        for f in avro["fields"]:
            _compile(f["type"], path + (f["name"],), cond, prog)
        return
    if kind == "union":
        idx = len(prog.steps)
        prog.steps.append(Step(K_UNION, None, cond, len(avro["branches"]), avro))
        single = non_null_branch(avro)
        member = 0
        for i, branch in enumerate(avro["branches"]):
            if branch["type"] == "null":
                continue
            sub = path if single is not None else path + (f"member{member}",)
            member += 1
            _compile(branch, sub, cond + ((idx, i),), prog)
        return
    raise SchemaError(f"type {kind!r} is not supported by expression decoding")


def _lit(v: Any) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def _case(selector: str | None, per_schema: dict[Any, str], default: str = "NULL") -> str:
    """CASE over the selector, collapsing to one expression when it can."""
    values = set(per_schema.values())
    if selector is None:
        return next(iter(values)) if values else default
    if not per_schema:
        return default
    parts = " ".join(f"WHEN {_lit(k)} THEN {v}" for k, v in per_schema.items())
    return f"(CASE {selector} {parts} ELSE {default} END)"


def _byte(word: str, i: int) -> str:
    return f"(shiftright({word}, {32 - 8 * i}) & 255)"


def _varlen(word: str) -> str:
    b = [_byte(word, i) for i in range(5)]
    return (
        f"(CASE WHEN {b[0]} < 128 THEN 1 WHEN {b[1]} < 128 THEN 2 WHEN {b[2]} < 128 THEN 3 "
        f"WHEN {b[3]} < 128 THEN 4 WHEN {b[4]} < 128 THEN 5 ELSE 6 END)"
    )


def _varraw(word: str, n: str) -> str:
    terms = [f"({_byte(word, 0)} & 127)"]
    for i in range(1, 5):
        terms.append(f"IF({n} > {i}, shiftleft({_byte(word, i)} & 127, {7 * i}), 0)")
    return "(" + " | ".join(terms) + ")"


def _is(kind_col: str, kind: int, kinds: list[int]) -> str:
    if len(kinds) == 1:
        return "true" if kinds[0] == kind else "false"
    return f"({kind_col} = {kind})"


def _by_kind(kind_col: str, kinds: list[int], exprs: dict[int, str]) -> str:
    """The expression of the step's kind, with no test when only one kind occurs."""
    if len(kinds) == 1:
        return exprs[kinds[0]]
    parts = " ".join(f"WHEN {kd} THEN {exprs[kd]}" for kd in kinds)
    return f"(CASE {kind_col} {parts} END)"


def _read5(binary: str, pos: str) -> str:
    return f"CAST(conv(hex(rpad(substring({binary}, {pos}, 5), 5, X'00')), 16, 10) AS BIGINT)"


@dataclass
class Decoded:
    """Result of :func:`decode`: the frame with new columns and their names."""

    df: DataFrame
    ok: str
    columns: dict[str, str]
    temps: list[str]

    def result(self, ok_name: str = "ok", prefix: str = "") -> DataFrame:
        """The input columns plus ``ok_name`` and one column per output, named
        ``prefix + field``; the decoder's working columns are dropped."""
        renamed = self.df.withColumnsRenamed(
            {self.ok: ok_name, **{v: prefix + k for k, v in self.columns.items()}}
        )
        return renamed.drop(*self.temps)


def decode(
    df: DataFrame,
    binary: str,
    start: str | int,
    schemas: Mapping[Any, Any],
    selector: str | None = None,
    outputs: Mapping[str, T.DataType] | None = None,
    by_position: bool = False,
) -> Decoded:
    """Decode the Avro datum in column ``binary`` starting at 1-based byte ``start``.

    ``schemas`` maps selector values to parsed Avro schemas; with ``selector``
    None there must be exactly one schema.  ``outputs`` names the output
    columns and their Spark types; by default the fields of the first schema.
    With ``by_position`` the n-th output takes the n-th top-level field of the
    row's schema, otherwise fields are matched by name.  Returns the frame with
    a boolean ``ok`` column (the datum is complete) and one column per output,
    NULL unless the datum decoded.
    """
    if selector is None and len(schemas) != 1:
        raise ValueError("a selector column is needed to decode several schemas")
    tag = f"__av{next(_counter)}_"
    progs = {k: compile_schema(s) for k, s in schemas.items()}
    first = next(iter(schemas.values()))
    if outputs is None:
        if first["type"] == "record":
            outputs = {f["name"]: spark_type(f["type"]) for f in first["fields"]}
        else:
            outputs = {"value": spark_type(first)}
    sel = f"`{selector}`" if selector else None
    length = f"{tag}len"
    stages: list[dict[str, str]] = []
    cur0 = f"{tag}c0"
    stages.append({length: f"octet_length(`{binary}`)", cur0: f"CAST({_lit(start) if isinstance(start, int) else '`' + start + '`'} AS BIGINT)"})
    temps = [length, cur0]
    nsteps = max((len(p.steps) for p in progs.values()), default=0)
    drops: list[tuple[int, list[str]]] = []
    for j in range(nsteps):
        c = f"{tag}c{j}"
        here = {k: p.steps[j] for k, p in progs.items() if j < len(p.steps)}
        kinds = sorted({s.kind for s in here.values()})
        kind = _case(sel, {k: str(s.kind) for k, s in here.items()})
        param = _case(sel, {k: str(s.param) for k, s in here.items() if s.param is not None})

        def cond_sql(s: Step) -> str:
            if not s.cond:
                return "true"
            return " AND ".join(f"coalesce({tag}i{u} = {b}, false)" for u, b in s.cond)

        active = _case(sel, {k: cond_sql(s) for k, s in here.items()}, "false")
        all_present = sel is None or len(here) == len(progs)
        w, n, r, x, nx, vn, vr, zz = (f"{tag}{p}{j}" for p in ("w", "n", "r", "x", "nx", "vn", "vr", "zz"))
        k_, a_, p_ = f"{tag}k{j}", f"{tag}a{j}", f"{tag}p{j}"
        st1 = {a_: active, w: _read5(f"`{binary}`", c)}
        if len(kinds) > 1:
            st1[k_] = kind
        if any(s.param is not None for s in here.values()):
            st1[p_] = param
        # Varints of lengths, indexes and ints fit 5 bytes; only a long (or the
        # upper half of a double) needs the next five.
        need_x = bool(set(kinds) & {K_LONG, K_DOUBLE})
        st2 = {n: _varlen(w)}
        st3 = {r: _varraw(w, n)}
        if need_x:
            st3[x] = f"IF({n} = 6 OR {_is(k_, K_DOUBLE, kinds)}, {_read5(f'`{binary}`', f'{c} + 5')}, NULL)"
            st4 = {nx: _varlen(x)}
            st5 = {vn: f"IF({n} < 6, {n}, 5 + {nx})", vr: f"IF({n} < 6, {r}, {r} | shiftleft({_varraw(x, nx)}, 35))"}
        else:
            st4 = {}
            st5 = {}
            vn, vr = n, r
        st6 = {zz: f"(shiftrightunsigned({vr}, 1) ^ (-({vr} & 1)))"}
        z32 = f"(shiftright({vr} & 4294967295, 1) ^ (-({vr} & 1)))"
        room = f"({length} - {c} + 1)"  # bytes left from the cursor on
        moves = {
            K_BOOLEAN: f"IF({room} >= 1, {c} + 1, NULL)",
            K_INT: f"IF({n} <= 5 AND {room} >= {n}, {c} + {n}, NULL)",
            K_LONG: f"IF({vn} <= 10 AND {room} >= {vn}, {c} + {vn}, NULL)",
            K_ENUM: f"IF({n} <= 5 AND {room} >= {n} AND {zz} >= 0 AND {zz} < {p_}, {c} + {n}, NULL)",
            K_UNION: f"IF({n} <= 5 AND {room} >= {n} AND {zz} >= 0 AND {zz} < {p_}, {c} + {n}, NULL)",
            K_LENGTH: f"IF({n} <= 5 AND {room} >= {n} AND {zz} >= 0 AND {zz} <= {room} - {n}, {c} + {n} + {zz}, NULL)",
            K_FIXED: f"IF({room} >= {p_}, {c} + {p_}, NULL)",
            K_FLOAT: f"IF({room} >= 4, {c} + 4, NULL)",
            K_DOUBLE: f"IF({room} >= 8, {c} + 8, NULL)",
        }
        move = _by_kind(k_, kinds, moves)
        c_next = f"{tag}c{j + 1}"
        nxt = move if (all_present and active == "true") else f"IF({a_}, {move}, {c})"
        st7 = {c_next: nxt}
        took = f"({a_} AND {c_next} IS NOT NULL)"
        st8 = {}
        ivals = {K_BOOLEAN: f"IF({_byte(w, 0)} = 1, 1, 0)", K_INT: z32, K_LONG: zz, K_ENUM: zz, K_UNION: zz}
        ikinds = [kd for kd in kinds if kd in ivals]
        if ikinds:
            st8[f"{tag}i{j}"] = f"IF({took}, {_by_kind(k_, ikinds, ivals)}, NULL)"
        bvals = {K_LENGTH: f"substring(`{binary}`, {c} + {n}, {zz})", K_FIXED: f"substring(`{binary}`, {c}, {p_})"}
        bkinds = [kd for kd in kinds if kd in bvals]
        if bkinds:
            st8[f"{tag}b{j}"] = f"IF({took}, {_by_kind(k_, bkinds, bvals)}, NULL)"
        if set(kinds) & {K_FLOAT, K_DOUBLE}:
            st8[f"{tag}d{j}"] = f"IF({took}, {_float_sql(w, x if need_x else 'CAST(0 AS BIGINT)', k_ if len(kinds) > 1 else str(kinds[0]))}, NULL)"
        for st in (st1, st2, st3, st4, st5, st6, st7, st8):
            if st:
                stages.append(st)
                temps.extend(st.keys())
        # Working columns of this step are dead once the cursor and values exist.
        dead = [a_, w, n, r, zz, c] + ([k_] if k_ in st1 else []) + ([p_] if p_ in st1 else [])
        dead += [x, nx, f"{tag}vn{j}", f"{tag}vr{j}"] if need_x else []
        drops.append((len(stages) - 1, dead))
    last = f"{tag}c{nsteps}"
    known = "true" if sel is None else f"{sel} IN ({', '.join(_lit(k) for k in progs)})"
    ok = f"{tag}ok"
    final: dict[str, str] = {ok: f"coalesce({known} AND {last} IS NOT NULL, false)"}
    columns: dict[str, str] = {}
    for pos, (name, dtype) in enumerate(outputs.items()):
        per: dict[Any, str] = {}
        for k, prog in progs.items():
            expr = _output_expr(prog, name, pos, dtype, tag, by_position)
            if expr is not None:
                per[k] = f"TRY_CAST({expr} AS {dtype.simpleString()})"
        body = _case(sel, per) if per else "NULL"
        out = f"{tag}o_{name}"
        final[out] = f"CAST(IF({ok}, {body}, NULL) AS {dtype.simpleString()})"
        columns[name] = out
    out_df = df
    drop_after = dict(drops)
    for i, st in enumerate(stages):
        out_df = out_df.withColumns({k: F.expr(v) for k, v in st.items()})
        if i in drop_after:
            out_df = out_df.drop(*drop_after[i])
    # The ok flag is referenced by every output, so it gets its own projection.
    out_df = out_df.withColumns({ok: F.expr(final.pop(ok))})
    out_df = out_df.withColumns({k: F.expr(v) for k, v in final.items()})
    # Filters on decoded columns must not be pushed below this point: pushing
    # one through the cursor projections would inline every step into the
    # next and grow the expression exponentially.  An observation node is a
    # no-op that the optimizer does not push predicates through.
    out_df = out_df.observe(f"{tag}decoded", F.count(F.lit(1)).alias("rows"))
    return Decoded(out_df, ok, columns, temps)


def _float_sql(w: str, x: str, kind: str) -> str:
    b = [_byte(w, i) for i in range(5)] + [_byte(x, i) for i in range(3)]
    fbits = f"({b[0]} | shiftleft({b[1]}, 8) | shiftleft({b[2]}, 16) | shiftleft({b[3]}, 24))"
    fs, fe, fm = f"shiftright({fbits}, 31)", f"(shiftright({fbits}, 23) & 255)", f"({fbits} & 8388607)"
    fl = (
        f"CASE WHEN {fe} = 255 THEN IF({fm} = 0, IF({fs} = 1, CAST('-Infinity' AS DOUBLE), CAST('Infinity' AS DOUBLE)), CAST('NaN' AS DOUBLE)) "
        f"WHEN {fe} = 0 THEN (1 - 2 * {fs}) * CAST({fm} AS DOUBLE) * pow(2D, -149D) "
        f"ELSE (1 - 2 * {fs}) * (1D + CAST({fm} AS DOUBLE) / 8388608D) * pow(2D, {fe} - 127) END"
    )
    ds = f"shiftright({b[7]}, 7)"
    de = f"(shiftleft({b[7]} & 127, 4) | shiftright({b[6]}, 4))"
    dm = (
        f"(shiftleft({b[6]} & 15, 48) | shiftleft({b[5]}, 40) | shiftleft({b[4]}, 32) | "
        f"shiftleft({b[3]}, 24) | shiftleft({b[2]}, 16) | shiftleft({b[1]}, 8) | {b[0]})"
    )
    db = (
        f"CASE WHEN {de} = 2047 THEN IF({dm} = 0, IF({ds} = 1, CAST('-Infinity' AS DOUBLE), CAST('Infinity' AS DOUBLE)), CAST('NaN' AS DOUBLE)) "
        f"WHEN {de} = 0 THEN (1 - 2 * {ds}) * CAST({dm} AS DOUBLE) * pow(2D, -1074D) "
        f"ELSE (1 - 2 * {ds}) * (1D + CAST({dm} AS DOUBLE) / 4503599627370496D) * pow(2D, {de} - 1023) END"
    )
    return f"IF({kind} = {K_FLOAT}, {fl}, {db})"


def _leaf_sql(step_idx: int, avro: Any, tag: str) -> str:
    kind = avro["type"]
    i, b, d = f"{tag}i{step_idx}", f"{tag}b{step_idx}", f"{tag}d{step_idx}"
    if kind == "string":
        return f"make_valid_utf8(CAST({b} AS STRING))"
    if kind in ("bytes", "fixed"):
        return b
    if kind == "enum":
        arr = ", ".join(_lit(s) for s in avro["symbols"])
        return f"element_at(array({arr}), CAST({i} AS INT) + 1)"
    if kind == "boolean":
        return f"({i} = 1)"
    if kind == "int":
        return f"CAST({i} AS INT)"
    if kind == "long":
        return i
    if kind == "float":
        return f"CAST({d} AS FLOAT)"
    if kind == "double":
        return d
    raise SchemaError(kind)


def _subtree_sql(prog: Program, path: tuple, avro: Any, tag: str) -> str | None:
    kind = avro["type"]
    if path in prog.leaves:
        idx, leaf = prog.leaves[path]
        return _leaf_sql(idx, leaf, tag)
    if kind == "record":
        parts = []
        for f in avro["fields"]:
            sub = _subtree_sql(prog, path + (f["name"],), f["type"], tag)
            parts.append(f"{_lit(f['name'])}, {sub if sub is not None else 'NULL'}")
        return f"named_struct({', '.join(parts)})"
    if kind == "union":
        single = non_null_branch(avro)
        if single is not None:
            return _subtree_sql(prog, path, single, tag)
        members = [b for b in avro["branches"] if b["type"] != "null"]
        parts = []
        for m, branch in enumerate(members):
            sub = _subtree_sql(prog, path + (f"member{m}",), branch, tag)
            parts.append(f"'member{m}', {sub if sub is not None else 'NULL'}")
        return f"named_struct({', '.join(parts)})"
    return None


def _output_expr(prog: Program, name: str, pos: int, dtype: T.DataType, tag: str, by_position: bool) -> str | None:
    avro = prog.avro
    if avro["type"] != "record":
        return _subtree_sql(prog, (), avro, tag) if (name == "value" or by_position and pos == 0) else None
    fields = avro["fields"]
    if by_position:
        if pos >= len(fields):
            return None
        f = fields[pos]
    else:
        match = [f for f in fields if f["name"] == name]
        if not match:
            return None
        f = match[0]
    return _subtree_sql(prog, (f["name"],), f["type"], tag)
