-- Certificate-checked units as unkeyed messages, the value a JSON object of
-- the 23 columns with NULL written as null.
WITH checked AS (
{{certificate_checked_units}}
)
SELECT CAST(NULL AS VARCHAR) AS key, CAST(json_object(
        'msgId', msgId,
        'bizId', bizId,
        'msgType', msgType,
        'bizUniqueId', bizUniqueId,
        'destination', destination,
        'FunctionCode', FunctionCode,
        'SenderCode', SenderCode,
        'ReceiverCode', ReceiverCode,
        'FileCreateTime', FileCreateTime,
        'MessageType', MessageType,
        'Description', Description,
        'vslName', vslName,
        'voyage', voyage,
        'VslImoNo', VslImoNo,
        'billNo', billNo,
        'vesselDeclarationPreNo', vesselDeclarationPreNo,
        'ctnNo', ctnNo,
        'UnitType', UnitType,
        'CertCtnrztnNo', CertCtnrztnNo,
        'CtnrGrossWt', CtnrGrossWt,
        'PkgQtyInCtnr', PkgQtyInCtnr,
        'CtnrSizeType', CtnrSizeType,
        'res_1', res_1
    ) AS VARCHAR) AS value
FROM checked
