"""Render conversations as training text with a loss flag for every segment.

A declarative template names the turn marks and the order that roles may take.
Texts can hold the marks themselves: they are escaped, and ``read_back`` gets the
exact turns from the rendered text.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Turn marks, role names as rendered, roles that are learned, and the role machine."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>"
    names: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    # From each state, the roles that may follow; a role's name is the next state.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    """Break up every ``##`` and ``</`` with a backslash, and double backslashes."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(doubled, "#(?=#)", r"#\\"), F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _rendered_role(role: Column, template: Template) -> Column:
    """A known role's name; any other role encoded, so that it can't hold a mark."""
    name = F.concat(F.lit("="), F.url_encode(role))
    for known, shown in template.names.items():
        name = F.when(role == known, shown).otherwise(name)
    return name


def _read_role(name: Column, template: Template) -> Column:
    role = F.url_decode(F.when(name.startswith("="), F.substring(name, 2, 2**31 - 1)).otherwise(""))
    for known, shown in template.names.items():
        role = F.when(name == shown, known).otherwise(role)
    return role


def render(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, valid``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Rows go by ``turn``, equal turns by role and text, and repeated rows are all
    rendered.  A null text or role counts as empty.  ``segments`` holds the text
    pieces in order, each with its loss flag; ``formatted`` joins them.
    ``valid`` tells whether the roles follow the template's order.  A
    conversation is one value, so its turns meet in one task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.opening), _rendered_role(t["role"], template), F.lit(template.after_role))
        pieces = ((opening, F.lit(False)), (escape(t["text"]), t["role"].isin(*template.learned)), (F.lit(template.closing + "\n"), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces))

    allowed = [f"{state}>{role}" for state, roles in template.order.items() for role in roles]
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.when(F.concat(s, F.lit(">"), t["role"]).isin(allowed), t["role"]).otherwise("refused"))
    return (whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), state.isin(*template.final).alias("valid"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .select("conv_id", "segments", "formatted", "valid"))


def read_back(rendered: DataFrame, template: Template = CHAT) -> DataFrame:
    """Turns and learned text as they stand in rendered conversations.

    Adds ``turns``, an array of ``role, text`` parsed from ``formatted`` alone,
    and ``learned``, all text under the loss flags, both unescaped.
    """
    # An escaped text never holds the closing mark, so each one ends a turn.
    parts = F.filter(F.split("formatted", f"\\Q{template.closing}\n\\E", -1), lambda p: p.startswith(template.opening))

    def turn(part: Column) -> Column:
        name = F.substring_index(F.substring(part, len(template.opening) + 1, 2**31 - 1), template.after_role, 1)
        text = part.substr(F.length(name) + len(template.opening) + len(template.after_role) + 1, F.length(part))
        return F.struct(_read_role(name, template).alias("role"), unescape(text).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.withColumns({"turns": F.transform(parts, turn), "learned": F.array_join(learned, "")})


def summary(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Checksums of what can be read back from every rendered conversation."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(render(turns, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
