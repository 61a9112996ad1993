"""Fixed settings of the monthly incident job.

Values here are parameters of the business rules, not of the execution: every
operator that uses one takes it as an argument with this value as the default.
"""

# Agents whose work the monthly reports cover (exact, case-sensitive codes).
REPORT_AGENTS = ("BLR01", "BLR02", "BLR03", "BLR04", "BLR05", "BLR06", "BLR07", "BLR08")

# Lock message written by the workflow system while another user holds an item.
LOCK_PHRASE = "is currently being processed"

# Tokens that identify the two source systems inside a task text (case ignored).
APEX_TOKEN = "apex"
COMMAND_TOKEN = "command"

# Category names used by the reports.
OTHER_CATEGORY = "Other"
INVENTORY_CATEGORY = "Inventory"
NO_CATEGORY = "No Category"
UNKNOWN_ISSUE = "Unknown"

# Taxonomy order of the categories, used to number category subsets.
CATEGORY_ORDER = ("Contract", "Pricing", "Interface", "Incomplete", "STPO", "Inventory", "Other")

# Columns of the category-mix report, in report order.
MIX_CATEGORIES = ("Contract", "Interface", "Inventory", "Pricing", "STPO", "Incomplete")

# Goods-issue tasks and units that make up the inventory report.
INVENTORY_TASKS = ("COMMAND - Ticket not Goods Issued", "JWS/APEX - Ticket not Goods Issued")
INVENTORY_UNITS = ("TON", "TO", "YD3")

# Work-item state that marks a finished item (exact match).
COMPLETED_STATE = "COMPLETED"

# Spreadsheet day numbers count days from this origin; fractions are times of day.
SERIAL_ORIGIN = "1899-12-30 00:00:00"
SERIAL_MIN = 1
SERIAL_MAX = 2958465

# Reference day for backlog ages: day number 46023 is 2026-01-01.
BACKLOG_AS_OF = 46023.0

# Number of plant/category pairs kept per agent by the top-plants report.
TOP_PLANTS_K = 3
