"""Status codes, event names and messages stored in the tables."""


class ClaimStatus:
    UNPAID = "01"
    PAID = "02"
    NO_MEMBER = "11"
    NO_PROVIDER = "12"
    BAD_DATES = "13"
    BAD_TAX_ID = "14"
    ERRORED = "15"
    SUBMITTED = "16"
    ZERO_PAID = "91"

    REJECTED = (NO_MEMBER, NO_PROVIDER, BAD_DATES, BAD_TAX_ID)
    SETTLED = (PAID, ZERO_PAID)


# Reason written to the reject table for each rejection status.
REJECT_REASONS = {
    ClaimStatus.NO_MEMBER: "Invalid member details submitted on claim",
    ClaimStatus.NO_PROVIDER: "INVALID PROVIDER DETAILS SUBMITTED ON CLAIM",
    ClaimStatus.BAD_DATES: "Service Span dates are not in same month and year",
    ClaimStatus.BAD_TAX_ID: "Provider Tax ID is incorrect for submitted Claim",
}


# Descriptions of the documented explanation codes on priced claim lines.
EXPLANATIONS = {
    "C04": "Missing medical modifier",
    "C11": "Coding error",
    "C15": "Missing or invalid authorization number",
    "C16": "Error or lack of information",
    "C18": "Duplicate claim or duplicate service",
    "C22": "Coordination of benefits error",
    "C27": "Insurance or coverage expired",
    "C29": "Time limit expired",
    "C45": "Excessive charges",
    "C50": "Service is not medically necessary",
    "C97": "Service already adjudicated",
    "PR": "Patient responsibility",
    "CR": "Correction and reversals",
}


class SubType:
    MEDICAL = "M"
    HOSPITAL = "H"

    ALL = (MEDICAL, HOSPITAL)


class Network:
    IN = ("I", "P")
    OUT = "O"

    ALL = (*IN, OUT)


class Role:
    """A provider's role on a claim."""

    BILLING = "85"
    SERVICING = "77"


class ProviderClass:
    """Provider classification that determines a debt's collection letter schedule."""

    PAR = "PAR"
    NON_PAR = "NON-PAR"
    VA = "VA"


class ReceivableType:
    WHOLE_CHARGE = "MO"
    REDUCTION = "MR"


class ReceivableStatus:
    ACTIVE = "A"
    INACTIVE = "I"
    VOID = "V"


class LedgerType:
    RECOVERY = "R"
    WRITE_OFF = "W"
    REVERSAL = "X"


class LedgerReason:
    RECOVERY = "RECOVERY"
    SMALL_WRITE_OFF = "SWOF"
    HOLD = "HOLD"
    HOLD_ENDED = "HOLD ENDED"


class OrderAction:
    """Manual actions a clerk can apply to a claim's receivables."""

    HOLD = "HOLD"
    RELEASE = "RELEASE"
    VOID = "VOID"

    ALL = (HOLD, RELEASE, VOID)


class CaseStatus:
    OPEN = "OPEN"
    HOLD = "HOLD"
    REOPEN = "REOPEN"
    VOID = "VOID"
    CLOSE = "CLOSE"

    LIVE = (OPEN, HOLD, REOPEN)
    WORKABLE = (OPEN, REOPEN)


class CaseEvent:
    OPEN = "OPEN"
    VOID = "VOID"
    CLOSE = "CLOSE"
    HOLD = "HOLD"
    HOLD_REMOVED = "HOLD REMOVED"
    INITIAL_LETTER = "INITIAL LETTER"
    FOLLOW_UP_LETTER = "FOLLOW UP LETTER"
    STOP_LETTERS = "STOP LETTERS"
    WRITE_OFF = "WRITE-OFF"

    LETTERS = (INITIAL_LETTER, FOLLOW_UP_LETTER)


class RecoveryError:
    """Error codes for rejected repayments."""

    NO_CLAIM_ID = 50001
    NO_PROVIDER_ID = 50002
    BAD_AMOUNT = 50003
    NO_RECEIVABLE = 50004
    NOTHING_OWED = 50005
    OVERPAYMENT = 50006


# Failed step and message written to the error log when a well-formed repayment is rejected.
LOGGED_RECOVERY_ERRORS = {
    RecoveryError.NO_RECEIVABLE: (
        1,
        "No active ACPR recovery record found for the Claim and Provider.",
    ),
    RecoveryError.NOTHING_OWED: (2, "ACPR recovery balance is already zero."),
    RecoveryError.OVERPAYMENT: (
        2,
        "Recovery amount cannot exceed remaining ACPR NET amount.",
    ),
}


class JobId:
    CLAIMS = "CLCL_PROCESSING"
    COLLECTION = "COLLECTION_LETTER_PROCESS"


class StepStatus:
    COMPLETED = "C"
    ERROR = "E"
