"""caseload: Spark jobs for employment-service records.

Three families of work, all expressed as DataFrame / Spark SQL plans:

* status history: turn a log of job-seeker state changes into validity
  intervals, then count first entries and standing stock per day, office
  and directorate (``caseload.plans.report``, ``caseload.plans.history``,
  ``caseload.plans.stock``);
* payslip sheets: compute formula-defined lines of yearly payslips for
  every sheet and month at once (``caseload.plans.sheets``);
* calendars: move dates forward past holidays and count working days
  (``caseload.plans.calendar``).

Loading, merging and streaming jobs live in ``caseload.plans.loads`` and
``caseload.streaming``.
"""

__all__ = ["session"]
