"""Language codes: the shortest ISO 639 code for the codes and English names in use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each code with its equivalents, from ISO 639-2.
_EQUIVALENTS = """
aa=aar,afar; ab=abk,abkhazian; ace=achinese; ach=acoli; ada=adangme; ady=adyghe,adygei; ae=ave,avestan;
af=afr,afrikaans; afh=afrihili; ain=ainu; ak=aka,akan; akk=akkadian; ale=aleut; alt=southern altai; am=amh,amharic;
an=arg,aragonese; ang=old english; anp=angika; ar=ara,arabic; arc=official aramaic,imperial aramaic;
arn=mapudungun,mapuche; arp=arapaho; arw=arawak; as=asm,assamese; ast=asturian,bable,leonese,asturleonese;
av=ava,avaric; awa=awadhi; ay=aym,aymara; az=aze,azerbaijani; ba=bak,bashkir; bal=baluchi; ban=balinese; bas=basa;
be=bel,belarusian; bej=beja,bedawiyet; bem=bemba; bg=bul,bulgarian; bh=bih,bihari languages; bho=bhojpuri;
bi=bis,bislama; bik=bikol; bin=bini; bla=siksika; bm=bam,bambara; bn=ben,bengali; bnt=bantu; bo=bod,tib,tibetan;
br=bre,breton; bra=braj; bs=bos,bosnian; bua=buriat; bug=buginese; byn=blin,bilin; ca=cat,catalan,valencian;
cad=caddo; car=galibi carib; ce=che,chechen; ceb=cebuano; ch=cha,chamorro; chb=chibcha; chg=chagatai; chk=chuukese;
chm=mari; chn=chinook jargon; cho=choctaw; chp=chipewyan,dene suline; chr=cherokee; chy=cheyenne; cnr=montenegrin;
co=cos,corsican; cop=coptic; cpe=english based creoles and pidgins; cpf=french-based creoles and pidgins;
cpp=portuguese-based creoles and pidgins; cr=cre,cree; crh=crimean tatar,crimean turkish; crp=creoles and pidgins;
cs=ces,cze,czech; csb=kashubian; cu=chu,church slavic,old slavonic,church slavonic,old bulgarian,old church slavonic;
cv=chv,chuvash; cy=cym,wel,welsh; da=dan,danish; dak=dakota; dar=dargwa; de=deu,ger,german; del=delaware; den=slave;
dgr=dogrib; din=dinka; doi=dogri; dsb=lower sorbian; dua=duala; dum=middle dutch; dv=div,divehi,dhivehi,maldivian;
dyu=dyula; dz=dzo,dzongkha; ee=ewe; efi=efik; egy=egyptian; eka=ekajuk; el=ell,gre,greek; elx=elamite; en=eng,english;
enm=middle english; eo=epo,esperanto; es=spa,spanish,castilian; et=est,estonian; eu=eus,baq,basque; ewo=ewondo;
fa=fas,per,persian; fan=fang; fat=fanti; ff=ful,fulah; fi=fin,finnish; fil=filipino,pilipino; fj=fij,fijian;
fo=fao,faroese; fr=fra,fre,french; frm=middle french; fro=old french; frr=northern frisian; frs=eastern frisian;
fur=friulian; fy=fry,western frisian; ga=gle,irish; gay=gayo; gba=gbaya; gd=gla,gaelic,scottish gaelic; gez=geez;
gil=gilbertese; gl=glg,galician; gmh=middle high german; gn=grn,guarani; goh=old high german; gon=gondi;
gor=gorontalo; got=gothic; grb=grebo; grc=ancient greek; gsw=swiss german,alemannic,alsatian; gu=guj,gujarati;
gv=glv,manx; gwi=gwich'in; ha=hau,hausa; hai=haida; haw=hawaiian; he=heb,hebrew; hi=hin,hindi; hil=hiligaynon;
hit=hittite; hmn=hmong,mong; ho=hmo,hiri motu; hr=hrv,croatian; hsb=upper sorbian; ht=hat,haitian,haitian creole;
hu=hun,hungarian; hup=hupa; hy=hye,arm,armenian; hz=her,herero; ia=ina,interlingua; iba=iban; id=ind,indonesian;
ie=ile,interlingue,occidental; ig=ibo,igbo; ii=iii,sichuan yi,nuosu; ik=ipk,inupiaq; ilo=iloko; inh=ingush; io=ido;
is=isl,ice,icelandic; it=ita,italian; iu=iku,inuktitut; ja=jpn,japanese; jbo=lojban; jpr=judeo-persian;
jrb=judeo-arabic; jv=jav,javanese; ka=kat,geo,georgian; kaa=kara-kalpak; kab=kabyle; kac=kachin,jingpho; kam=kamba;
kaw=kawi; kbd=kabardian; kg=kon,kongo; kha=khasi; kho=khotanese,sakan; ki=kik,kikuyu,gikuyu; kj=kua,kuanyama,kwanyama;
kk=kaz,kazakh; kl=kal,kalaallisut,greenlandic; km=khm,central khmer; kmb=kimbundu; kn=kan,kannada; ko=kor,korean;
kok=konkani; kos=kosraean; kpe=kpelle; kr=kau,kanuri; krc=karachay-balkar; krl=karelian; kru=kurukh; ks=kas,kashmiri;
ku=kur,kurdish; kum=kumyk; kut=kutenai; kv=kom,komi; kw=cor,cornish; ky=kir,kirghiz,kyrgyz; la=lat,latin; lad=ladino;
lah=lahnda; lam=lamba; lb=ltz,luxembourgish,letzeburgesch; lez=lezghian; lg=lug,ganda;
li=lim,limburgan,limburger,limburgish; ln=lin,lingala; lo=lao; lol=mongo; loz=lozi; lt=lit,lithuanian;
lu=lub,luba-katanga; lua=luba-lulua; lui=luiseno; lun=lunda; lus=lushai; lv=lav,latvian; mad=madurese; mag=magahi;
mai=maithili; mak=makasar; man=mandingo; mas=masai; mdf=moksha; mdr=mandar; men=mende; mg=mlg,malagasy; mga=middle
irish; mh=mah,marshallese; mi=mri,mao,maori; mic=mi'kmaq,micmac; min=minangkabau; mk=mkd,mac,macedonian;
ml=mal,malayalam; mn=mon,mongolian; mnc=manchu; mni=manipuri; moh=mohawk; mos=mossi; mr=mar,marathi; ms=msa,may,malay;
mt=mlt,maltese; mus=creek; mwl=mirandese; mwr=marwari; my=mya,bur,burmese; myv=erzya; na=nau,nauru; nap=neapolitan;
nb=nob,norwegian bokmål; nd=nde,north ndebele; nds=low german,low saxon; ne=nep,nepali; new=nepal bhasa,newari;
ng=ndo,ndonga; nia=nias; niu=niuean; nl=nld,dut,dutch,flemish; nn=nno,norwegian nynorsk; no=nor,norwegian; nog=nogai;
non=old norse; nqo=n'ko; nr=nbl,south ndebele; nso=pedi,sepedi,northern sotho; nv=nav,navajo,navaho; nwc=classical
newari,old newari,classical nepal bhasa; ny=nya,chichewa,chewa,nyanja; nym=nyamwezi; nyn=nyankole; nyo=nyoro;
nzi=nzima; oc=oci,occitan,provençal; oj=oji,ojibwa; om=orm,oromo; or=ori,oriya; os=oss,ossetian,ossetic; osa=osage;
ota=ottoman turkish; pa=pan,panjabi,punjabi; pag=pangasinan; pal=pahlavi; pam=pampanga,kapampangan; pap=papiamento;
pau=palauan; peo=old persian; phn=phoenician; pi=pli,pali; pl=pol,polish; pon=pohnpeian; pro=old provençal;
ps=pus,pushto,pashto; pt=por,portuguese; qu=que,quechua; raj=rajasthani; rap=rapanui; rar=rarotongan,cook islands
maori; rm=roh,romansh; rn=run,rundi; ro=ron,rum,romanian,moldavian,moldovan; rom=romany; ru=rus,russian;
rup=aromanian,arumanian,macedo-romanian; rw=kin,kinyarwanda; sa=san,sanskrit; sad=sandawe; sah=yakut; sai=south
american indian; sam=samaritan aramaic; sas=sasak; sat=santali; sc=srd,sardinian; scn=sicilian; sco=scots;
sd=snd,sindhi; se=sme,northern sami; sel=selkup; sg=sag,sango; sga=old irish; sgn=sign languages; shn=shan;
si=sin,sinhala,sinhalese; sid=sidamo; sk=slk,slo,slovak; sl=slv,slovenian; sm=smo,samoan; sma=southern sami; smj=lule
sami; smn=inari sami; sms=skolt sami; sn=sna,shona; snk=soninke; so=som,somali; sog=sogdian; sq=sqi,alb,albanian;
sr=srp,serbian; srn=sranan tongo; srr=serer; ss=ssw,swati; st=sot,southern sotho; su=sun,sundanese; suk=sukuma;
sus=susu; sux=sumerian; sv=swe,swedish; sw=swa,swahili; syc=classical syriac; syr=syriac; ta=tam,tamil; te=tel,telugu;
tem=timne; ter=tereno; tet=tetum; tg=tgk,tajik; th=tha,thai; ti=tir,tigrinya; tig=tigre; tk=tuk,turkmen; tkl=tokelau;
tl=tgl,tagalog; tlh=klingon,tlhingan-hol; tli=tlingit; tmh=tamashek; tn=tsn,tswana; to=ton,tonga; tpi=tok pisin;
tr=tur,turkish; ts=tso,tsonga; tsi=tsimshian; tt=tat,tatar; tum=tumbuka; tvl=tuvalu; tw=twi; ty=tah,tahitian;
tyv=tuvinian; udm=udmurt; ug=uig,uighur,uyghur; uga=ugaritic; uk=ukr,ukrainian; umb=umbundu; ur=urd,urdu;
uz=uzb,uzbek; ve=ven,venda; vi=vie,vietnamese; vo=vol,volapük; vot=votic; wa=wln,walloon; wal=walamo; war=waray;
was=washo; wo=wol,wolof; xal=kalmyk,oirat; xh=xho,xhosa; yap=yapese; yi=yid,yiddish; yo=yor,yoruba;
za=zha,zhuang,chuang; zap=zapotec; zbl=blissymbols,blissymbolics,bliss; zen=zenaga; zgh=standard moroccan tamazight;
zh=zho,chi,chinese; zu=zul,zulu; zun=zuni; zza=zaza,dimili,dimli,kirdki,kirmanjki,zazaki
"""
# Codes for no, several or unknown languages.
_NO_LANGUAGE = ("mis", "mul", "und", "zxx")

_CODES = {
    name: code for code, names in (entry.split("=") for entry in " ".join(_EQUIVALENTS.split()).split("; ")) for name in names.split(",")
}


def language_code(declared: Column) -> Column:
    """The language of a declaration such as ``en-GB``, ``eng`` or ``English``: a code of two letters, or three where there is none.

    NULL for anything else, and for codes that name no single language.
    """
    label = F.lower(F.trim(declared))
    code = F.regexp_extract(label, "^([a-z]{2,3})(?:[-_].*)?$", 1)
    known = F.str_to_map(F.lit(",".join(f"{name}={code}" for name, code in _CODES.items())), F.lit(","), F.lit("="))
    found = F.coalesce(F.try_element_at(known, F.when(code != "", code).otherwise(label)), F.nullif(code, F.lit("")))
    return F.when(~found.isin(*_NO_LANGUAGE), found)
