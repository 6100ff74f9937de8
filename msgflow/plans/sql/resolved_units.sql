-- The declared units with the ORG_MSG_NO of every receipt whose number
-- equals the unit's cargo audit number.
WITH units AS (
{{declared_units}}
)
SELECT u.*, r.ORG_MSG_NO
FROM units u
LEFT JOIN danack_receipts r ON u.vesselDeclarationPreNo = r.AA_RCP_NO
