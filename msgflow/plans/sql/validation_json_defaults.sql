-- Each check result as a JSON object of all 26 columns, NULL written as "".
WITH validated AS (
{{validated_units}}
)
SELECT CAST(json_object(
        'msgId', coalesce(msgId, ''),
        'bizId', coalesce(bizId, ''),
        'msgType', coalesce(msgType, ''),
        'bizUniqueId', coalesce(bizUniqueId, ''),
        'destination', coalesce(destination, ''),
        'FunctionCode', coalesce(FunctionCode, ''),
        'SenderCode', coalesce(SenderCode, ''),
        'ReceiverCode', coalesce(ReceiverCode, ''),
        'FileCreateTime', coalesce(FileCreateTime, ''),
        'MessageType', coalesce(MessageType, ''),
        'Description', coalesce(Description, ''),
        'vslName', coalesce(vslName, ''),
        'voyage', coalesce(voyage, ''),
        'VslImoNo', coalesce(VslImoNo, ''),
        'billNo', coalesce(billNo, ''),
        'vesselDeclarationPreNo', coalesce(vesselDeclarationPreNo, ''),
        'ctnNo', coalesce(ctnNo, ''),
        'UnitType', coalesce(UnitType, ''),
        'CertCtnrztnNo', coalesce(CertCtnrztnNo, ''),
        'CtnrGrossWt', coalesce(CtnrGrossWt, ''),
        'PkgQtyInCtnr', coalesce(PkgQtyInCtnr, ''),
        'CtnrSizeType', coalesce(CtnrSizeType, ''),
        'res_1', coalesce(res_1, ''),
        'res_2', coalesce(res_2, ''),
        'ORG_MSG_NO', coalesce(ORG_MSG_NO, ''),
        'res_3', coalesce(res_3, '')
    ) AS VARCHAR) AS json
FROM validated
