"""Job lifecycle logging."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("bateia.jobs")


@contextmanager
def logged(job_name: str) -> Iterator[None]:
    """Log a job's start and end. Exceptions are logged and re-raised so that the scheduler sees the failure."""
    log.info("%s: started", job_name)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: failed: %s", job_name, error)
        raise
    log.info("%s: finished in %.1f s", job_name, time.monotonic() - start_time)
