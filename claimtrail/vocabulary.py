"""Source system codes and report labels.

Accounting staff filter on these strings, so they must be preserved exactly, including misspellings.
"""

from typing import NamedTuple

# Codes that identify a write-off line as a claim against a carrier.
WRITTEN_OFF_TYPE = "4"
RESERVED_STATE = "2"
CARRIER_CAUSE = "Recobro a transportadora"


class CarrierRule(NamedTuple):
    """Rule that assigns `carrier` if any regex in `patterns` is found in the lowercased text."""

    carrier: str
    patterns: tuple[str, ...]


# Patterns for carrier names as entered by staff. The last matching rule takes precedence.
CARRIER_RULES = (
    CarrierRule("Deprisa", ("depr",)),
    CarrierRule("Servientrega", ("servien",)),
    CarrierRule("Rotterdan", ("rotterdan", "roterdan")),
    CarrierRule("Linio", ("linio",)),
    CarrierRule("Tcc", ("tcc",)),
    CarrierRule("Aldia", ("aldia",)),
    CarrierRule("Logysto", ("logysto", "vueltap")),
    CarrierRule("Empresariales", ("empresari",)),
    CarrierRule("Teclogi", ("teclogi",)),
    CarrierRule("Agil cargo", ("agil cargo", "a.cargo")),
    CarrierRule("Mensajeros", ("mensajer",)),
    CarrierRule("Exxe", ("exxe",)),
    CarrierRule("Integra", ("integra",)),
    CarrierRule("Corona", ("corona",)),
)

# Site IDs of stores and distribution centres, and the site type labels.
STORE_IDS = (
    "5",
    "6",
    "13",
    "18",
    "19",
    "25",
    "30",
    "35",
    "36",
    "37",
    "38",
    "43",
    "45",
    "50",
    "53",
    "56",
    "60",
    "72",
    "82",
    "85",
    "93",
    "96",
    "98",
    "101",
    "108",
    "123",
    "131",
    "138",
    "139",
    "141",
    "142",
    "143",
    "183",
    "322",
)
CENTRE_IDS = (
    "2000",
    "2001",
    "2002",
    "3000",
    "3002",
    "9901",
    "9903",
    "9905",
    "9921",
    "9951",
    "9961",
    "9970",
)
STORE = "TIENDA"
CENTRE = "CD"
OTHER_SITE = "OTROS"

# Closure status of a case charged to a third party, and the closure reconciliation results.
CHARGED_CLOSURE = "Cierre x F4 cobrado a terceros"
CLAIM_WITH_CLOSURE = "P-CF11"
CLAIM_WITHOUT_CLOSURE = "N-CF11"
CLOSURE_WITHOUT_CLAIM = "nf4_ycf11"

# Results of reconciling claims with the tracking sheet.
CLAIM_WITH_TRACKING = "yf4-ycd"
CLAIM_WITHOUT_TRACKING = "yf4-ncd"
TRACKING_WITHOUT_CLAIM = "nf4-ycd"

# Results of a ledger reference lookup.
FOUND = "Encontrado en SAP"
NOT_FOUND = "No encontrado en SAP"

# Tracking statuses that need special handling.
STATUS_PENDING = "PENDIENTE"
STATUS_SENT = "OK ENVIADO A CONTABILIDAD"
STATUS_SHRINKAGE = "F4 DE MERMA"
STATUS_CAUSE_CHANGED = "CD cambia motivo de F4 de recobro a merma"

# Tracking status -> recovery state, and the default state for a claim with no status.
RECOVERY_STATES = {
    "PENDIENTE GENERAR NC": "Pendiente gestión CD",
    "PENDIENTE GENERAR OC": "Pendiente gestión CD",
    "PENDIENTE SOLICTUD BONIFICACION CONTABILIDAD": "Pendiente gestión CD",
    STATUS_SENT: "Gestión CD finalizada",
    STATUS_CAUSE_CHANGED: STATUS_CAUSE_CHANGED,
}
STATE_WITHOUT_STATUS = "Diferencia entre SRX y CD"

# Document type alias -> canonical spelling.
DOC_TYPE_SPELLINGS = {
    "NOTA CREDITO": "NC",
    "RECIBO DE EXONERACIÓN": "RECIBO DE EXONERACION",
    "REXO": "RECIBO DE EXONERACION",
}

# Document type -> audit status, for documents found and not found in the ledger.
FOUND_STATUSES = {
    "FELE": "FELE encontrada en SAP",
    "NC": "NC encontrada en SAP",
    "RECIBO DE EXONERACION": "REXO encontrado en SAP",
    "CXC": "CXC encontrado en SAP",
}
NOT_FOUND_STATUSES = {
    "FELE": "FELE no encontrada en SAP",
    "NC": "NC no encontrada en SAP",
    "RECIBO DE EXONERACION": "REXO no encontrado en SAP",
    "CXC": "CXC no encontrado en SAP",
}

# Audit statuses that override the document status, and remarks appended to a status.
AUDIT_UNTRACKED = "No presentes en base de CD"
AUDIT_AFTER_CUTOFF = "F4 realizados después de fecha de corte"
AUDIT_PENDING = "Docuemento contable pendiente"
REMARK_OVERDUE = " + F4 con fecha reserva mayor a 60 días"
REMARK_EARLY_POSTING = " + Registro SAP anterior a F4"

# Audit statuses that count as money recovered. Only a credit note may predate its claim.
RECOVERED_STATUSES = (
    *FOUND_STATUSES.values(),
    FOUND_STATUSES["NC"] + REMARK_EARLY_POSTING,
)

# Row and column labels for the month matrices.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MONTH_PENDING = "Pendiente recobro"
MONTH_WAITING = "En espera"
TOTAL_LABEL = "Total"
