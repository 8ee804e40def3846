"""Lease-based locking that prevents scheduled runs from overlapping."""

import logging
import random
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from reeltally.storage.folders import Folder, OwnedFolder

LEASE_SECONDS = 2 * 3600
RETRY_SECONDS = 10

log = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def in_turn(root: Folder) -> Iterator[None]:
    """Block until the lease under ``root`` is acquired. For streams, which no scheduler retries."""
    with ExitStack() as stack:
        while True:
            try:
                stack.enter_context(single_run(root))
                break
            except RunInProgress as error:
                log.info("waiting, since %s", error)
                time.sleep(random.uniform(0, 2 * RETRY_SECONDS))
        yield


@contextmanager
def single_run(root: Folder, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lease under ``root``, or raise ``RunInProgress``.

    Each run creates its lease before checking for others, so at least one of two concurrent runs
    detects the conflict and backs off. The lease of a killed run expires after
    ``lease_seconds``. A run that outlives its lease is still fenced off by the commit check.
    """
    leases = root.child("leases")
    own_lease = OwnedFolder(leases, str(int(time.time() + lease_seconds)))
    own_lease.create()
    try:
        for name in leases.names():
            expires_at = name.partition("-")[0]
            if (
                name != own_lease.name
                and expires_at.isdigit()
                and int(expires_at) > time.time()
            ):
                raise RunInProgress(f"another run holds {leases / name}")
        yield
    finally:
        own_lease.remove()
