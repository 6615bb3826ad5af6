"""Texts of the chat helper, as column expressions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.rules import display_name, map_literal

# Phrase completing "Your application {id} has been {phrase}." per case status.
STATUS_PHRASES = {
    "SUBMITTED": "received and is being processed",
    "EXTRACTING": "under review",
    "NEEDS_REVIEW": "under review",
    "READY_FOR_DECISION": "being reviewed by our team",
    "APPROVED": "approved! Congratulations",
    "REJECTED": "been reviewed",
}
DEFAULT_PHRASE = "in progress"

CONTACT_SOON = "We'll contact you within 24 hours if we need anything else."
HEAR_BACK = "You should hear back within 24 hours."
ASK_FOR_ID = "I need your application number to look up your status. It should look like CU-2024-00123."
NOT_FOUND = "I couldn't find that application. Please check the application number and try again."
CALLBACK = ("I'm creating a callback request for your application {case_id}. A loan officer will call you at "
            "{phone} within 2 hours during business hours. Is there anything else I can help with?")
DEFAULT_PHONE = "the number on file"
TIMELINE = ("Based on current volume, we expect to complete initial review by tomorrow at 3 PM. "
            "You'll receive an email when there's an update.")
FALLBACK = "I'm not sure how to help with that. Can you rephrase your question?"

RECEIVED_MARK = "✅"
WAITING_MARK = "⏳"


def _lines(types: Column, mark: str) -> Column:
    return F.array_join(F.transform(types, lambda t: F.concat(F.lit(mark + " "), display_name(t), F.lit("\n"))), "")


def status_message(case_id: Column, status: Column, received: Column, missing: Column) -> Column:
    """The chat status reply for one case."""
    phrase = F.coalesce(F.try_element_at(map_literal(STATUS_PHRASES), status), F.lit(DEFAULT_PHRASE))
    head = F.concat(F.lit("Your application "), case_id, F.lit(" has been "), phrase, F.lit(".\n\n"))
    recv = F.when(F.size(received) > 0, F.concat(F.lit("Documents received:\n"), _lines(received, RECEIVED_MARK))) \
        .otherwise(F.lit(""))
    wait = F.when(F.size(missing) > 0, F.concat(F.lit("\nStill waiting for:\n"), _lines(missing, WAITING_MARK))) \
        .otherwise(F.lit(""))
    tail = (F.when(status.isin("SUBMITTED", "EXTRACTING", "NEEDS_REVIEW"), F.lit("\n" + CONTACT_SOON))
            .when(status == "READY_FOR_DECISION", F.lit("\n" + HEAR_BACK)).otherwise(F.lit("")))
    return F.concat(head, recv, wait, tail)


def callback_reply(case_id: Column, phone: Column) -> Column:
    before, rest = CALLBACK.split("{case_id}")
    middle, after = rest.split("{phone}")
    return F.concat(F.lit(before), case_id, F.lit(middle), F.coalesce(phone, F.lit(DEFAULT_PHONE)), F.lit(after))
