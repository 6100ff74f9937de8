-- Each declared unit as a compact JSON object of its 22 columns in order,
-- NULL columns left out.
WITH units AS (
{{declared_units}}
)
SELECT '{' || concat_ws(',',
        CASE WHEN msgId IS NOT NULL THEN '"msgId":' || CAST(to_json(msgId) AS VARCHAR) END,
        CASE WHEN bizId IS NOT NULL THEN '"bizId":' || CAST(to_json(bizId) AS VARCHAR) END,
        CASE WHEN msgType IS NOT NULL THEN '"msgType":' || CAST(to_json(msgType) AS VARCHAR) END,
        CASE WHEN bizUniqueId IS NOT NULL THEN '"bizUniqueId":' || CAST(to_json(bizUniqueId) AS VARCHAR) END,
        CASE WHEN destination IS NOT NULL THEN '"destination":' || CAST(to_json(destination) AS VARCHAR) END,
        CASE WHEN FunctionCode IS NOT NULL THEN '"FunctionCode":' || CAST(to_json(FunctionCode) AS VARCHAR) END,
        CASE WHEN SenderCode IS NOT NULL THEN '"SenderCode":' || CAST(to_json(SenderCode) AS VARCHAR) END,
        CASE WHEN ReceiverCode IS NOT NULL THEN '"ReceiverCode":' || CAST(to_json(ReceiverCode) AS VARCHAR) END,
        CASE WHEN FileCreateTime IS NOT NULL THEN '"FileCreateTime":' || CAST(to_json(FileCreateTime) AS VARCHAR) END,
        CASE WHEN MessageType IS NOT NULL THEN '"MessageType":' || CAST(to_json(MessageType) AS VARCHAR) END,
        CASE WHEN Description IS NOT NULL THEN '"Description":' || CAST(to_json(Description) AS VARCHAR) END,
        CASE WHEN vslName IS NOT NULL THEN '"vslName":' || CAST(to_json(vslName) AS VARCHAR) END,
        CASE WHEN voyage IS NOT NULL THEN '"voyage":' || CAST(to_json(voyage) AS VARCHAR) END,
        CASE WHEN VslImoNo IS NOT NULL THEN '"VslImoNo":' || CAST(to_json(VslImoNo) AS VARCHAR) END,
        CASE WHEN billNo IS NOT NULL THEN '"billNo":' || CAST(to_json(billNo) AS VARCHAR) END,
        CASE WHEN vesselDeclarationPreNo IS NOT NULL THEN '"vesselDeclarationPreNo":' || CAST(to_json(vesselDeclarationPreNo) AS VARCHAR) END,
        CASE WHEN ctnNo IS NOT NULL THEN '"ctnNo":' || CAST(to_json(ctnNo) AS VARCHAR) END,
        CASE WHEN UnitType IS NOT NULL THEN '"UnitType":' || CAST(to_json(UnitType) AS VARCHAR) END,
        CASE WHEN CertCtnrztnNo IS NOT NULL THEN '"CertCtnrztnNo":' || CAST(to_json(CertCtnrztnNo) AS VARCHAR) END,
        CASE WHEN CtnrGrossWt IS NOT NULL THEN '"CtnrGrossWt":' || CAST(to_json(CtnrGrossWt) AS VARCHAR) END,
        CASE WHEN PkgQtyInCtnr IS NOT NULL THEN '"PkgQtyInCtnr":' || CAST(to_json(PkgQtyInCtnr) AS VARCHAR) END,
        CASE WHEN CtnrSizeType IS NOT NULL THEN '"CtnrSizeType":' || CAST(to_json(CtnrSizeType) AS VARCHAR) END
    ) || '}' AS json
FROM units
