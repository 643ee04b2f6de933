"""Tests for report emails, parsed as an email client would. All addresses, valid and invalid, are fictitious."""

from email import message_from_string
from email.policy import default

import pytest
from reelmatch.sinks.mail import Letter
from reelmatch.sinks.tables import Table
from reelmatch.validation import InputError
from tests.support.rows import table


def read_mail(path):
    message = message_from_string(path.read_text(encoding="utf-8"), policy=default)
    addresses = [address.addr_spec for address in message["To"].addresses]
    return (
        message,
        addresses,
        [part.get_content() for part in message.iter_attachments()],
    )


def test_email_template_requires_a_valid_sender():
    with pytest.raises(InputError, match="sender"):
        Letter("desk")
